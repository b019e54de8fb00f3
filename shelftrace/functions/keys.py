"""Surrogate keys and fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*values: Column | str) -> Column:
    """Hash an ordered list of string or numeric columns into a 32-character MD5 hex digest.

    Each value's length is included in the hash, so null differs from an empty string, and moving characters
    between adjacent values changes the result. Pass timestamps as ``unix_micros``, because their string
    representation depends on the session time zone.
    """
    lengths = [F.coalesce(F.octet_length(value), F.lit(-1)) for value in values]
    return F.md5(F.concat_ws(":", *lengths, *values))
