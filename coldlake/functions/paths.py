"""Match and parse landing file paths. Paths are split on '/' and never decoded."""

import re
from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldlake.functions.times import read_date


def matches_glob(path: Column, *globs: str) -> Column:
    """Check whether the end of the path matches any glob. ``*`` matches within one segment."""
    return path.rlike(rf"/(?:{'|'.join(map(_glob_to_regex, globs))})\z")


def may_match_glob(path: Column, *globs: str) -> Column:
    """Build a looser predicate than ``matches_glob`` that Spark can push down to Parquet."""
    return reduce(or_, (path.contains(max(glob.split("*"), key=len)) for glob in globs))


def glob_pushdown_filter(globs: Iterable[str], feed_globs: Iterable[str]) -> re.Pattern:
    """Build a regex selecting the folders to search (root-relative, with a trailing slash).

    Within known feeds, only folders that can lead to a glob match are selected. Other folders are
    never pruned, since they may contain a copy of a feed at any depth.
    """
    parent_globs = [
        glob[: slash.start()] for glob in globs for slash in re.finditer("/", glob)
    ]
    feed_prefixes = "|".join(
        re.escape(feed_glob.partition("*")[0]) for feed_glob in feed_globs
    )
    return re.compile(
        rf"(?!{feed_prefixes})|(?:{'|'.join(map(_glob_to_regex, parent_globs))})/\Z"
    )


def build_folder_pattern(glob: str, day: date) -> str:
    """Restrict a feed's glob to a single day's folder."""
    feed_prefix, _, _, _, file_pattern = glob.rsplit("/", 4)
    return f"{feed_prefix}/{day:%Y/%m/%d}/{file_pattern}"


def feed_from_path(path: Column, feed_globs: Mapping[str, str]) -> Column:
    """Return the name of the first feed whose glob matches the path, or null if none does."""
    return F.coalesce(
        *[F.when(matches_glob(path, glob), name) for name, glob in feed_globs.items()]
    )


def file_name(path: Column) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def day_folder(path: Column) -> Column:
    """Return the three segments before the file name (normally yyyy/MM/dd), without validation."""
    return F.substring_index(F.substring_index(path, "/", -4), "/", 3)


def endpoint_from_path(path: Column) -> Column:
    """Return the segment before the day folder, which is the endpoint name in API feeds."""
    return F.substring_index(F.substring_index(path, "/", -5), "/", 1)


def read_day_folder(folder: Column) -> Column:
    """Parse a yyyy/MM/dd folder as a date, or return null if it is invalid."""
    return F.when(~folder.contains("-"), read_date(F.translate(folder, "/", "-")))


def segments_from(path: Column, start_index: int) -> Column:
    """Return the path segments starting at a zero-based index."""
    segments = F.split(path, "/")
    return F.slice(segments, F.lit(start_index + 1), F.size(segments))


def segments_after(path: Column, anchor: str) -> Column:
    """Return the path segments after the first ``anchor`` segment, or null if there is none."""
    segments = F.split(path, "/")
    position = F.array_position(segments, anchor).cast("int")
    return F.when(position > 0, F.slice(segments, position + 1, F.size(segments)))


def _glob_to_regex(glob: str) -> str:
    return "[^/]*".join(map(re.escape, glob.split("*")))
