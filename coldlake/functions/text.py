"""Strict parsers for string columns. Values that do not match the expected format become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return F.col(quoted(name))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast the text to ``data_type`` if it fully matches the pattern, otherwise return null."""
    return F.when(full_match(text, pattern), text.try_cast(data_type))


def read_count(text: Column) -> Column:
    """Parse one to nine digits as an int."""
    return cast_if_matches(text, r"\d{1,9}", "int")


def parse_id(text: Column) -> Column:
    """Parse an optional minus sign and one to eighteen digits as a bigint."""
    return cast_if_matches(text, r"-?\d{1,18}", "bigint")


def read_whole(text: Column, data_type: str = "bigint") -> Column:
    """Parse any integer that fits the type, also accepting the ``7.0`` format of legacy loads."""
    return cast_if_matches(
        F.regexp_replace(text, r"\.0\z", ""), r"-?\d{1,19}", data_type
    )


def read_number(text: Column) -> Column:
    """Parse an optional minus sign, one to nine digits and an optional fraction as a double."""
    return cast_if_matches(text, r"-?\d{1,9}(?:\.\d+)?", "double")


def read_amount(text: Column) -> Column:
    """Parse a monetary amount with up to ten integer digits and two decimal places."""
    return cast_if_matches(text, r"-?\d{1,10}(?:\.\d{1,2})?", "decimal(12,2)")


def read_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean."""
    return cast_if_matches(text, "(?i:true|false)", "boolean")


def fingerprint(*texts: Column) -> Column:
    """Compute a SHA-256 hash to shuffle in place of wide string columns.

    The input is length-prefixed so that nulls, empty strings and values shifted across column
    boundaries all hash differently.
    """
    lengths = [F.coalesce(F.octet_length(text), F.lit(-1)) for text in texts]
    return F.unhex(F.sha2(F.concat_ws(",", *lengths, *texts), 256))
