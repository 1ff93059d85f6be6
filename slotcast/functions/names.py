"""Ride name formatting and parsing for model labels, URLs and folder names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    left,
    lit,
    lower,
    regexp_replace,
    split,
    translate,
    try_element_at,
    xxhash64,
)


def ride_label(ride: Column) -> Column:
    """Build a saved model's label by removing colons and replacing spaces with underscores."""
    return translate(ride, " :", "_")


def ride_slug(ride: Column) -> Column:
    """Build the URL slug by keeping only ASCII letters and digits and lowercasing the result."""
    return lower(regexp_replace(ride, "[^A-Za-z0-9]+", ""))


def url_ride(url: Column) -> Column:
    """Extract the ride from a URL ending in ``/<park>/<ride>/``."""
    return try_element_at(split(url, "/"), lit(-2))


def extract_park_from_url(url: Column) -> Column:
    """Extract the park from a URL ending in ``/<park>/<ride>/``."""
    return try_element_at(split(url, "/"), lit(-3))


def to_folder_name(ride: Column) -> Column:
    """Build a short, readable ASCII folder name, with a hash suffix to avoid slug collisions."""
    return concat_ws("-", left(ride_slug(ride), lit(60)), F.hex(xxhash64(ride)))
