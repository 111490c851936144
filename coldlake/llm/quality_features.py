"""Extract bounded, language-agnostic surface features from text for the quality ranker."""

import math
from operator import eq
from string import ascii_uppercase, digits

from pyspark.sql import DataFrame
from zstandard import ZstdCompressor

from coldlake.llm.batches import map_values
from coldlake.llm.text import to_utf8

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "capitals": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&@^~=+_",
    "separators": b"|<>/\\[]{}",
}

FEATURES = (
    *_BYTE_CLASSES,
    "repeated_words",
    "stuttered_words",
    "repeated_lines",
    "unfinished_lines",
    "word_density",
    "compressed_size",
    "length",
)


def with_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` column with the ``FEATURES`` of the full ``text``, each between 0 and 1.

    All features are 0 if the text is null or has no words.
    """
    return map_values(
        docs, [to_utf8("text")], _extract_features, "features array<double>"
    )


def _extract_features(text: bytes) -> tuple[list[float]]:
    words = text.split()
    if not words:
        return ([0.0] * len(FEATURES),)
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    ratios = [
        *(
            1 - len(text.translate(None, byte_class)) / len(text)
            for byte_class in _BYTE_CLASSES.values()
        ),
        1 - len(set(words)) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(len(line) for line in lines if line[-1] not in b".!?\"'") / len(text),
        len(words) / len(text),
        len(ZstdCompressor(level=1).compress(text)) / len(text),
        math.log(len(words), 1_000_000),
    ]
    # The square root spreads out small ratios, the range that separates prose from low-quality text.
    return ([math.sqrt(min(ratio, 1)) for ratio in ratios],)
