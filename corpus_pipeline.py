"""From raw documents to token ids: clean, deduplicate, decontaminate and encode a corpus.

    spark-submit corpus_pipeline.py EXPORT OUTPUT

``EXPORT`` holds ``documents.parquet`` and ``benchmark.parquet``. Each stage takes the session, the
previous stage's output and that folder. All stages except the last return the same columns as
their input.

Every stage accepts empty input, processes texts without truncation, and passes other columns through
unchanged, regardless of names or nulls. Each documents how it handles null texts and duplicate rows.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldlake.llm.bpe import round_trip
from coldlake.llm.decontamination import drop_contaminated
from coldlake.llm.line_dedup import dedup_lines
from coldlake.llm.near_dedup import drop_near_duplicates
from coldlake.llm.odd_sketch import Sketcher
from coldlake.llm.quality_rules import apply_quality_rules
from coldlake.llm.rows import pack_metadata, unpack_columns, unpack_with_text
from coldlake.llm.text import null_to_empty
from coldlake.llm.tokenizer_files import load_vocabulary
from coldlake.runtime import materialize_result, repartition_if_small
from coldlake.sources.export import Export


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules, with failing lines removed.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    evaluated_df = apply_quality_rules(pack_metadata(repartition_if_small(docs)))
    return unpack_with_text(evaluated_df.filter("kept"), F.col("clean_text"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents, and drop any document this leaves blank.

    Null and already empty texts are kept as empty strings. Duplicate rows are counted once.
    """
    deduplicated_df = dedup_lines(
        pack_metadata(repartition_if_small(docs)), min_docs=10
    )
    should_keep = (F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"\S")
    return unpack_with_text(deduplicated_df.filter(should_keep), F.col("kept_text"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster (80% five-word shingle similarity).

    Texts without words and rows without an id are never clustered. Duplicate rows are kept once.
    """
    return drop_near_duplicates(
        repartition_if_small(docs), Sketcher(shingle_words=5, min_percent=80)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word-level 10-gram with any benchmark item.

    Null and empty texts are kept. Each row is checked on its own text, even with duplicate ids.
    """
    return drop_contaminated(
        repartition_if_small(docs), Export(spark, sf_dir).table("benchmark"), window=10
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids`` and ``n_tokens``, and check that the ids decode to it.

    These columns and the ``round_trips`` flag overwrite existing columns of the same name. Null or
    empty texts have no tokens, and duplicate rows produce duplicate results.
    """
    encoded_df = round_trip(
        pack_metadata(repartition_if_small(docs)), load_vocabulary()
    )
    return unpack_columns(
        encoded_df,
        "token_ids",
        n_tokens=F.size("token_ids").cast("long"),
        round_trips=F.col("decoded_text") == null_to_empty("text"),
    ).drop("text")


STAGES = [
    ("quality_rules", keep_good_text),
    ("line_dedup", drop_common_lines),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output to shared storage."""
    docs = Export(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
