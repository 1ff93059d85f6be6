"""Column expressions that classify posted wait times."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit


def is_closed(wait: Column) -> Column:
    """Return 1 if the wait is exactly 0, else 0. Negative waits are invalid, not closures."""
    return (wait == 0).cast("int")


def is_short(wait: Column, threshold: Column) -> Column:
    """Check whether a ride is open with a wait below ``threshold``. Never returns null."""
    return coalesce((wait > 0) & (wait < threshold), lit(False))
