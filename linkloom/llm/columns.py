"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    translate,
    unhex,
)


def text_or_empty(column: str) -> Column:
    """Return the column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def valid_text(column: str) -> Column:
    """Like `text_or_empty`, but replace invalid UTF-8 with U+FFFD so the text is safe to pass to Python."""
    return make_valid_utf8(text_or_empty(column))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column) -> Column:
    """Return the 32-byte binary SHA-256 digest of the text."""
    return unhex(sha2(text, 256))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
