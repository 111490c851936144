"""Queries that run the LLM operators with standard settings on an export's full corpus tables.

The tables are ``documents``, ``labels``, ``benchmark`` and ``pages``. Texts and token ids are
reported as digests, which makes two runs cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldlake.llm.bpe import round_trip
from coldlake.llm.decontamination import find_contamination
from coldlake.llm.licenses import scan_licenses
from coldlake.llm.line_dedup import dedup_lines
from coldlake.llm.near_dedup import find_near_duplicates
from coldlake.llm.odd_sketch import Sketcher
from coldlake.llm.quality_features import with_features
from coldlake.llm.quality_ranker import fit_ranker
from coldlake.llm.quality_rules import apply_quality_rules
from coldlake.llm.text import sha256
from coldlake.llm.tokenizer_files import load_vocabulary
from coldlake.llm.url_filter import ALLOW, BLOCK, classify_urls, extract_page_links
from coldlake.llm.warc import Archive
from coldlake.runtime import materialize, create_scratch_folder, repartition_if_small
from coldlake.sources.export import EXPORT_TIME, Export

# The hosts and paths that ``url_verdicts`` allows and blocks.
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and return line counts and a text digest."""
    return dedup_lines(_load_documents(spark, data_dir), min_docs=10).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha256(F.col("kept_text")).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and number of removed characters."""
    return apply_quality_rules(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_chars",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return round_trip(_load_documents(spark, data_dir), load_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        sha256(F.col("decoded_text")).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES`` and its aliases' verdicts."""
    pages_df = Export(spark, data_dir).table("pages")
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return classify_urls(
        pages_df.select("page_id", "url"), rules_df, extract_page_links(pages_df)
    ).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality ranker and score each document, holding out 20% of labels for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    features_df = materialize(
        with_features(_load_documents(spark, data_dir)).drop("text")
    )
    ranker = fit_ranker(
        features_df, Export(spark, data_dir).table("labels").filter(~is_held_out)
    )
    return ranker.score(features_df, pass_score=0.3).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a scratch WARC archive and read their records back by URL."""
    pages_df = Export(spark, data_dir).table("pages")
    archive = Archive.write(
        pages_df, f"{create_scratch_folder(spark)}/archive", EXPORT_TIME
    )
    return archive.read_urls(pages_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    benchmark_df = Export(spark, data_dir).table("benchmark")
    return find_contamination(
        _load_documents(spark, data_dir), benchmark_df, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, with its notices and their evidence as JSON."""
    return scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        F.nullif(F.array_join("licenses", ","), F.lit("")).alias("licenses"),
        F.size("findings").cast("long").alias("n_notices"),
        F.to_json("findings").alias("notices"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    return find_near_duplicates(
        _load_documents(spark, data_dir), Sketcher(shingle_words=3, min_percent=85)
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(Export(spark, data_dir).table("documents")).select(
        "doc_id", "text"
    )
