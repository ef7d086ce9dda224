"""Models trained on hull inspections, voyages and ocean grids."""
