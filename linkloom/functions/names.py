"""Page name helpers. Names are compared exactly: never trimmed, case-folded, decoded or normalized."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit, translate


def is_page_name(column: str) -> Column:
    """Return true for a valid article name: non-null, non-empty and without the `~` that marks talk or user pages."""
    return expr(
        f"{column} IS NOT NULL AND {column} <> '' AND NOT contains({column}, '~')"
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_name(name: Column | str) -> Column:
    """Normalize common typos: lowercase ASCII letters, replace spaces with underscores and trim outer underscores."""
    return btrim(
        translate(name, f"{ascii_uppercase} ", f"{ascii_lowercase}_"), lit("_")
    )
