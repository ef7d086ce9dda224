"""Column helpers for handling null or empty values and exploding constants into rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(text: Column) -> Column:
    """Check that a string is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def coalesce_non_empty(preferred: Column, fallback: Column) -> Column:
    """Return ``preferred`` unless it is null or empty; otherwise return ``fallback``, even if empty."""
    return F.when(preferred != "", preferred).otherwise(fallback)


def first_element(array: Column) -> Column:
    """Return the first element, or null for a null or empty array."""
    return F.get(array, 0)


def explode_constants(constants: Sequence[tuple], *names: str) -> Column:
    """Explode each row into one row per tuple in ``constants``, with the tuple's values as the named columns."""
    return F.stack(
        F.lit(len(constants)), *(F.lit(value) for row in constants for value in row)
    ).alias(*names)
