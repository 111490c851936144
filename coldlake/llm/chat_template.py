"""Chat template for training: each turn is ``<turn>role<say>text</turn>`` followed by a newline.

Roles and texts are escaped so they never contain a marker. Backslashes are doubled, and one is
inserted after the ``<`` of any marker-like sequence. Unescaping restores the exact original text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>\n"
# Each marker is expected to encode as a single special token.
MARKER_TOKENS = 3


def escape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"\\|<(?=(?:/?turn|say)>)", r"$0\\")


def unescape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turn_header(role: Column) -> Column:
    """Build the ``<turn>role<say>`` prefix that precedes a turn's text."""
    return F.concat(F.lit(OPEN), escape_markers(role), F.lit(SAY))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (``role``, ``text``) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, SAY, 1), F.lit(len(OPEN) + 1))
        text = F.substring_index(turn, SAY, -1)
        return F.struct(
            unescape_markers(role).alias("role"), unescape_markers(text).alias("text")
        )

    return F.transform(F.array_remove(F.split(formatted, CLOSE), ""), parse_turn)


def extract_masked_texts(formatted: Column, spans: Column) -> Column:
    """Extract and unescape each (``start``, ``length``) span of the formatted text."""
    return F.transform(
        spans,
        lambda span: unescape_markers(
            F.substr(formatted, span["start"] + 1, span["length"])
        ),
    )
