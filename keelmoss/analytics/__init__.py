"""Reports, audits and analyses of the fleet, its voyages and its scores."""
