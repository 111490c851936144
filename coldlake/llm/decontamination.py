"""Detect benchmark contamination in training documents, and remove the spans or the documents.

The benchmark's word n-grams are broadcast as a hash table. Each document n-gram is hashed and
looked up map-side, and hash matches are verified word by word, so only true hits are shuffled.
Everything runs in the JVM.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased, so
whitespace and punctuation do not affect matching.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlake.functions.evaluation import evaluate_once
from coldlake.llm.rows import pack_columns, unpack_columns
from coldlake.llm.text import ascii_lower, null_to_empty
from coldlake.operators.joins import join_on
from coldlake.runtime import materialize, materialize_result

# Java regexes check listed characters with one table lookup, but check ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = rf"[^{_SEPARATORS}]+"

BROADCAST_BYTES = 64 * 1024 * 1024
# Broadcast table overhead per row and per array element, excluding the text itself.
_ROW_BYTES, _VALUE_BYTES = 96, 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate documents (``doc_id``, ``text``) with matches to items (``item_id``, ``text``).

    Matches every n-gram of ``window`` words in a benchmark item, or the whole item if it is
    shorter. If the n-grams exceed ``broadcast_bytes``, they are split into batches of about that
    size and the documents are scanned once per batch.

    Added columns, which replace any of the same name:
        n_words, n_hit: Number of words in the document, and of those covered by a matching n-gram.
        hit_spans: Contiguous spans of matched words, as 0-based ``first`` and ``last`` indices.
        item_ids: Sorted, distinct IDs of the matching items, as strings.
        contaminated: Whether any word matched.

    A null or empty text has no words in either input, and texts are never truncated. Every row gets
    a result, including duplicates and rows with a null ID. Items with a null ID are matched but
    omitted from ``item_ids``. An empty benchmark produces no matches.
    """
    annotated_df = _with_hits(docs, benchmark, window, broadcast_bytes)
    return unpack_columns(
        annotated_df,
        "n_words",
        n_hit=F.zeroifnull("n_hit").cast("long"),
        hit_spans=F.coalesce("hit_spans", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=F.isnotnull("n_hit"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving the columns unchanged."""
    return unpack_columns(
        _with_hits(docs, benchmark, window, broadcast_bytes).filter("n_hit IS NULL")
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``clean_parts``: the verbatim segments of ``text`` outside the hit spans.

    Segments are not concatenated, as that could create a new benchmark match. Separators after a
    span are removed with it, and empty segments are dropped. A text without hits yields one
    segment, and a null or empty text yields none. Otherwise behaves like ``find_contamination``.
    """
    text = null_to_empty("row.text")
    spans = F.col("hit_spans")
    # Piece 0 holds the leading separators, and piece n + 1 is word n with its trailing separators.
    pieces = F.concat(
        F.array(F.regexp_extract(text, rf"\A[{_SEPARATORS}]*", 0)),
        F.regexp_extract_all(text, F.lit(rf"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0),
    )
    starts = F.concat(
        F.array(F.lit(0)), F.transform(spans, lambda span: span["last"] + 2)
    )
    ends = F.concat(
        F.transform(spans, lambda span: span["first"] + 1), F.array(F.size("pieces"))
    )
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.array_join(F.slice("pieces", start + 1, end - start), ""),
    )
    clean_parts = F.when(spans.isNull(), F.array(text)).otherwise(segments)
    annotated_df = _with_hits(docs, benchmark, window, broadcast_bytes)
    split_df = annotated_df.withColumn(
        "pieces", evaluate_once(F.when(spans.isNotNull(), pieces))
    )
    return unpack_columns(split_df, clean_parts=F.array_remove(clean_parts, ""))


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Return the packed rows with ``n_words``, left-joined to their hit summaries."""
    if window < 1:
        raise ValueError("a window has at least one word")
    # The text hash disambiguates rows with duplicate or null IDs.
    key_cols = ["doc_id", F.xxhash64(null_to_empty("text")).alias("version")]

    def build_hit_summaries() -> DataFrame:
        ngrams_df = materialize(_benchmark_windows(benchmark, window))
        total_bytes, ngram_lengths = ngrams_df.agg(
            F.sum("bytes"), F.collect_set(F.size("phrase"))
        ).first()
        num_batches = max(1, math.ceil((total_bytes or 0) / broadcast_bytes))
        tokenized_df = docs.select(
            *key_cols, evaluate_once(_words("text")).alias("words")
        )
        hit_dfs = [
            materialize(
                _find_hits(
                    tokenized_df,
                    ngrams_df.filter(F.pmod("hash", F.lit(num_batches)) == batch),
                    ngram_lengths,
                )
            )
            for batch in range(num_batches)
        ]
        return _summarise_hits(reduce(DataFrame.union, hit_dfs))

    n_words = (
        F.regexp_count(null_to_empty("text"), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("n_words")
    )
    summaries_df = materialize_result(docs.sparkSession, build_hit_summaries)
    packed_df = pack_columns(docs, *key_cols, n_words)
    return join_on(
        packed_df, summaries_df, ["doc_id", "version"], "left", nulls_match=True
    )


def _words(col_name: str) -> Column:
    return F.regexp_extract_all(
        ascii_lower(null_to_empty(col_name)), F.lit(_WORD_PATTERN), 0
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return distinct n-grams as ``phrase``, with ``hash``, ``item_ids`` and size in ``bytes``."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    values = F.concat("phrase", "item_ids")
    estimated_bytes = (
        _ROW_BYTES
        + _VALUE_BYTES * F.size(values)
        + F.octet_length(F.array_join(values, ""))
    )
    return (
        benchmark.select(
            F.col("item_id").cast("string"),
            evaluate_once(_words("text")).alias("words"),
        )
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", "start", window).alias("phrase"))
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        .withColumns({"hash": F.xxhash64("phrase"), "bytes": estimated_bytes})
    )


def _find_hits(
    tokenized_df: DataFrame, ngrams_df: DataFrame, ngram_lengths: list[int]
) -> DataFrame:
    """Find verified matches of the given n-grams, which must be small enough to broadcast.

    Do not use higher-order functions here. Without them, whole-stage codegen fuses the steps into
    one loop, where a document's exploded positions share its word array instead of copying it.
    """
    ngram = F.slice("words", F.col("first") + 1, "length")
    return (
        tokenized_df.withColumn(
            "length", F.explode(F.lit(sorted(ngram_lengths)).cast("array<int>"))
        )
        .filter(F.size("words") >= F.col("length"))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
        )
        .join(F.broadcast(ngrams_df), F.xxhash64(ngram) == F.col("hash"))
        # With a plain equality filter, the optimizer would add the words to the join key.
        .withColumn("verified", evaluate_once(ngram == F.col("phrase")))
        .filter("verified")
        .select("doc_id", "version", "first", "length", "item_ids")
    )


def _summarise_hits(hits_df: DataFrame) -> DataFrame:
    """Aggregate hits to one row per text. Row size is bounded by text length and benchmark size."""
    positions = F.col("places")
    covered_ranges = F.collect_set(
        F.sequence("first", F.col("first") + F.col("length") - 1)
    )

    def merge_distinct(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(arrays)))

    def find_span_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~F.get(positions, i + step).eqNullSafe(pos + step)
        )

    return (
        hits_df.groupBy("doc_id", "version")
        .agg(
            merge_distinct(covered_ranges).alias("covered"),
            merge_distinct(F.collect_set("item_ids")).alias("item_ids"),
        )
        .withColumn("places", evaluate_once(F.col("covered")))
        .select(
            "doc_id",
            "version",
            "item_ids",
            F.size(positions).alias("n_hit"),
            F.arrays_zip(
                find_span_boundaries(-1).alias("first"),
                find_span_boundaries(1).alias("last"),
            ).alias("hit_spans"),
        )
    )
