"""Jobs that wire operators to inputs and stored tables."""
