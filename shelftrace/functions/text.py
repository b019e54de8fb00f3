"""Text normalisation for names and titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def folded(text: Column | str) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return null_if_empty(F.lower(F.trim(text)))


def slugify(text: Column | str) -> Column:
    """Text as the stem of a file name: ``Flat Screen TV's`` gives ``flat_screen_tvs``."""
    normalised = F.replace(F.lower(text), F.lit("'"))
    return F.btrim(F.regexp_replace(normalised, "[^a-z0-9]+", "_"), F.lit("_"))


def safe_folder_name(text: Column) -> Column:
    """Return a short, collision-resistant ASCII name: the text if already safe, else a slug plus a hash of the text."""
    hashed_name = F.concat(
        F.left(slugify(text), F.lit(32)),
        F.lit("_"),
        F.left(F.sha2(text, 256), F.lit(16)),
    )
    return F.when(text.rlike(r"\A[a-z0-9-]{1,64}\z"), text).otherwise(hashed_name)


def words(text: Column | str) -> Column:
    """Split text into distinct lowercase ASCII alphanumeric tokens. Null input gives an empty array."""
    normalised = F.lower(
        F.regexp_replace(F.coalesce(text, F.lit("")), "[^A-Za-z0-9]+", " ")
    )
    return F.array_remove(F.array_distinct(F.split(normalised, " ")), "")
