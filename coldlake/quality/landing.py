"""Landing zone quality checks: file inventory, malformed records and files no job ingests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlake.declared import (
    ALL_FEEDS,
    API_FEEDS,
    ENDPOINT_FEEDS,
    FAILURE_GLOB,
    OTHER_FEED,
    REQUEST_COLUMNS,
    REQUEST_GLOB,
)
from coldlake.functions.evaluation import evaluate_once
from coldlake.functions.json import is_object, get_member, members
from coldlake.functions.paths import (
    day_folder,
    endpoint_from_path,
    feed_from_path,
    file_name,
    matches_glob,
    read_day_folder,
    segments_after,
)
from coldlake.functions.times import utc_day
from coldlake.operators.json_fields import profile_json_fields
from coldlake.operators.recommendations import PATH_ANCHOR, count_options
from coldlake.sources.landing import Landing, is_blank, split_lines


def parse_request_paths(files: DataFrame) -> DataFrame:
    """Parse request log paths under any root into fields, and flag the ingestible ones."""
    path, segments = F.col("path"), F.col("tail")
    request_kind = F.get(segments, 1)
    ingestible = (
        (F.size(segments) == 7)
        & (request_kind == "RECOMMENDATION_REQUEST")
        & path.endswith(".json")
    )
    return (
        files.select(
            "path", evaluate_once(segments_after(path, PATH_ANCHOR)).alias("tail")
        )
        .filter(segments.isNotNull())
        .select(
            "path",
            F.get(segments, 0).alias("customer_id"),
            request_kind.alias("request_kind"),
            F.get(segments, 2).alias("request_type"),
            read_day_folder(F.array_join(F.slice(segments, 4, 3), "/")).alias(
                "folder_date"
            ),
            file_name(path).alias("request_id"),
            ingestible.alias("ingestible"),
        )
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Count files, bytes, lines and malformed lines per feed and UTC day.

    Files that match no known feed are grouped under ``other``.
    """
    lines = F.filter(split_lines(F.col("content")), lambda line: ~is_blank(line))
    line_count = F.size("readable")
    return (
        files.select(
            F.coalesce(
                feed_from_path(F.col("path"), ALL_FEEDS), F.lit(OTHER_FEED)
            ).alias("feed"),
            utc_day(F.col("modified_time")).alias("landed_day"),
            F.octet_length("content").alias("bytes"),
            evaluate_once(F.transform(lines, is_object)).alias("readable"),
        )
        .groupBy("feed", "landed_day")
        .agg(
            F.count("*").alias("files"),
            F.sum("bytes").alias("bytes"),
            F.sum(line_count).alias("lines"),
            F.sum(F.size(F.array_remove("readable", True))).alias("bad_lines"),
            F.count_if(line_count == 0).alias("empty_files"),
        )
    )


def bad_lines(files: DataFrame) -> DataFrame:
    """Return non-blank lines that are not JSON objects, with their 1-based line numbers.

    ``whole_file_valid`` distinguishes recoverable pretty-printed files from corrupt ones.
    """

    def to_malformed_record(line: Column, index: Column) -> Column:
        numbered_line = F.struct((index + 1).alias("line_number"), line.alias("line"))
        return F.when(~is_blank(line) & ~is_object(line), numbered_line)

    content = F.col("content")
    malformed_lines = F.array_compact(
        F.transform(split_lines(content), to_malformed_record)
    )
    return (
        files.select("path", "content", evaluate_once(malformed_lines).alias("bad"))
        .filter(F.size("bad") > 0)
        .select("path", "bad", is_object(content).alias("whole_file_valid"))
        .select("path", F.inline("bad"), "whole_file_valid")
    )


def recover_multiline_requests(files: DataFrame) -> DataFrame:
    """Recover requests from pretty-printed files, which ingestion stores only as null rows.

    Returns the path, the request columns in their bronze format, and the number of
    ``recommendations`` missing from silver for each request.
    """
    content = F.col("content")
    is_multiline = (
        F.size(F.filter(split_lines(content), lambda line: ~is_blank(line))) > 1
    )
    return (
        files.filter(matches_glob(F.col("path"), REQUEST_GLOB) & is_multiline)
        .select("path", evaluate_once(members(content)).alias("members"))
        .filter("members IS NOT NULL")
        .select(
            "path",
            *[get_member(F.col("members"), key).alias(key) for key in REQUEST_COLUMNS]
        )
        .withColumn("recommendations", count_options(F.col("orders")))
    )


def summarize_arrival_delays(files: DataFrame) -> DataFrame:
    """Count files by feed and arrival delay, measured in UTC days since the folder date.

    A load that reads only today's and yesterday's folders misses files more than a day late.
    ``days_late`` is null for folders without a valid date.
    """
    path = F.col("path")
    days_late = F.datediff(
        utc_day(F.col("modified_time")), read_day_folder(day_folder(path))
    )
    return (
        files.groupBy(
            feed_from_path(path, ALL_FEEDS).alias("feed"), days_late.alias("days_late")
        )
        .agg(F.count("*").alias("files"))
        .filter("feed IS NOT NULL")
    )


def feed_schemas(landing: Landing) -> DataFrame:
    """Scan all files of each API feed for every field's type, record count and first-seen time."""
    lines = landing.lines(*API_FEEDS.values()).withColumn(
        "feed", feed_from_path(F.col("path"), API_FEEDS)
    )
    return profile_json_fields(lines, ["feed"], "line", "modified_time")


def compute_failure_rates(landing: Landing) -> DataFrame:
    """Compute logged calls, failed calls and the failure rate per endpoint and folder date."""
    path = F.col("path")
    calls = landing.lines(*API_FEEDS.values()).select(
        endpoint_from_path(path).alias("endpoint"),
        read_day_folder(day_folder(path)).alias("call_day"),
        matches_glob(path, FAILURE_GLOB).alias("failed"),
        evaluate_once(is_object(F.col("line"))).alias("readable"),
    )
    return (
        calls.filter(F.col("endpoint").isin(*ENDPOINT_FEEDS))
        .filter("readable AND call_day IS NOT NULL")
        .groupBy("endpoint", "call_day")
        .agg(
            F.count_if(~F.col("failed")).alias("logged_calls"),
            F.count_if("failed").alias("failed_calls"),
            (F.count_if("failed") / F.count("*")).alias("failure_share"),
        )
    )
