"""Normalizing free-typed names and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_space(c) -> Column:
    """Leading and trailing white space (spaces, tabs, line breaks) removed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalized_key(c) -> Column:
    """Trimmed of surrounding white space and lower-cased; empty becomes null."""
    c = F.col(c) if isinstance(c, str) else c
    key = F.lower(strip_space(c))
    return F.when(key == "", F.lit(None).cast("string")).otherwise(key)


def trimmed_lower(c) -> Column:
    """Trimmed and lower-cased, keeping empty strings as they are."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(strip_space(c))
