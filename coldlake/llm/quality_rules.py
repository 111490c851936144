"""Remove low-quality lines, then reject documents that lose too much text.

Filtering lines first preserves the good prose on a page that also has a menu and a cookie banner.
Rules are column expressions, so adding one only requires passing another function. No data is
shuffled.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlake.functions.evaluation import evaluate_once
from coldlake.llm.batches import map_values
from coldlake.llm.text import null_to_empty, to_utf8

type LineRule = Callable[[Column], Column]

# Website template text: navigation labels match whole lines, boilerplate phrases match within one.
_NAVIGATION_LABELS = (
    "home",
    "menu",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "skip to main content",
    "read more",
    "learn more",
    "click here",
    "sign in",
    "sign up",
    "log in",
    "share this",
)
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "lorem ipsum",
)
_BOILERPLATE_MAX_CHARS = 300

_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”“’»)\]]*+(?:\s|\z)|[。！？]"""
_SYMBOLS = b"#*$%&|<>"
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 5
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def badly_punctuated(line: Column) -> Column:
    """Flag lines with no sentence ending in their second half, or too many symbol runs like ``!!``."""
    trimmed = F.btrim(line, F.lit(" \t\v\f\r"))
    second_half = F.right(trimmed, F.ceil(F.length(trimmed) / 2).cast("int"))
    n_symbol_runs = F.regexp_count(line, F.lit(r"[!?#*$%&^~=+|<>]{2,}"))
    return ~second_half.rlike(_SENTENCE_END_PATTERN) | (
        (n_symbol_runs >= 2) & (4 * n_symbol_runs > _word_count(line))
    )


def navigation(line: Column) -> Column:
    """Flag menus and breadcrumbs (short items between separators) and standalone link labels."""
    n_separators = F.regexp_count(line, F.lit(r"[|>»›·•](?<!\S.)(?!\S)"))
    is_menu = (n_separators >= 2) & (_word_count(line) <= 5 * n_separators)
    return is_menu | line.rlike(
        rf"(?i)\A\W*+(?:{'|'.join(_NAVIGATION_LABELS)})[\s\p{{P}}]*+\z"
    )


def boilerplate(line: Column) -> Column:
    """Flag short lines that contain a boilerplate phrase.

    Long lines are exempt, since a real paragraph may discuss the same topics.
    """
    has_phrase = line.rlike(rf"(?i)\b(?:{'|'.join(_BOILERPLATE_PHRASES)})\b")
    return (F.length(line) <= _BOILERPLATE_MAX_CHARS) & has_phrase


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": navigation,
    "boilerplate": boilerplate,
    "punctuation": badly_punctuated,
}


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_percent: int = 50,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add quality metrics for ``text``, the cleaned text and a pass/fail flag to each row.

    Added columns, which overwrite existing columns of the same name:
        n_words, word_chars, n_symbols: Counts of words, their code points, and symbols ``#*$%&|<>``.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line.
        n_repeat_words: Number of words covered by a 5-gram that occurs more than once.
        line_faults: The first rule that each line fails, or null if it passes.
        clean_text, lost_chars: The text without failing lines, and the number of characters removed.
        base_failed: Whether the original text has too few words or too many repeated words.
        kept: Whether ``base_failed`` is false and at most ``max_lost_percent`` of the characters
            were removed.

    A null text is treated as empty and rejected for having no words. Blank lines pass every rule.
    Texts are never truncated. Each row is evaluated independently using only ``text``, so duplicate
    rows get the same result.
    """
    text = null_to_empty("text")
    lines = F.split(text, "\n")

    def find_first_violation(line: Column) -> Column:
        violations = [F.when(rule(line), name) for name, rule in rules.items()]
        return F.when(
            line.rlike(r"\S"), F.coalesce(*violations, F.lit(None).cast("string"))
        )

    valid_lines = F.zip_with(
        lines, "line_faults", lambda line, violation: F.when(violation.isNull(), line)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    within_loss_limit = 100 * F.col("lost_chars") <= max_lost_percent * F.length(
        text
    ).cast("long")
    return (
        map_values(docs, [to_utf8("text")], _compute_metrics, _METRICS_SCHEMA)
        .withColumn(
            "line_faults", evaluate_once(F.transform(lines, find_first_violation))
        )
        .withColumn("clean_text", evaluate_once(F.array_join(valid_lines, "\n")))
        .withColumn(
            "lost_chars", (F.length(text) - F.length("clean_text")).cast("long")
        )
        .withColumn("base_failed", (F.col("n_words") < min_words) | is_repetitive)
        .withColumn("kept", ~F.col("base_failed") & within_loss_limit)
    )


def _word_count(line: Column) -> Column:
    return F.regexp_count(line, F.lit(r"\S+"))


def _compute_metrics(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_ngrams() -> zip:
        return zip(*(islice(words, offset, None) for offset in range(_REPEAT_WINDOW)))

    if len(set(iter_ngrams())) > len(words) - _REPEAT_WINDOW:
        return 0
    ngram_counts = Counter(iter_ngrams())
    n_repeated = 0
    prev_end = 0
    for start, ngram in enumerate(iter_ngrams()):
        if ngram_counts[ngram] > 1:
            n_repeated += start + _REPEAT_WINDOW - max(start, prev_end)
            prev_end = start + _REPEAT_WINDOW
    return n_repeated
