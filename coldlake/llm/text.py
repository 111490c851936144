"""Text helpers shared by the operators.

Whitespace and letter case follow ASCII rules, so results do not depend on the Unicode version or
locale. In tasks, ``split``, ``strip`` and ``lower`` on UTF-8 bytes follow the same rules.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def to_utf8(col_name: str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return null_to_empty(col_name).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text as lowercase hex, treating null as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)
