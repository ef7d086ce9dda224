"""Scalar helper functions. Column expressions use only built-ins and are independent of the session time zone."""
