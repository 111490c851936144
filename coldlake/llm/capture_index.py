"""A two-level index from URLs to the byte ranges of their records.

Captures are sorted by reversed-host URL key and written as CDXJ lines in independently compressed
blocks. A sparse block index stores the first and last key of each block. A lookup searches the
block index, then reads and searches only the blocks that may contain the key.

The index is range-partitioned into shards, each with its own block index, so no process has to
load all of it. The captures of one URL or host may span any number of blocks and shards.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain, groupby, islice
from operator import itemgetter

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.llm.batches import map_partitions
from coldlake.llm.shared_files import read_file, read_ranges, write_file

CAPTURE_SCHEMA = (
    "key string, timestamp string, filename string, offset long, length long"
)

# At the default block size a shard holds up to ten million captures, which keeps the shard
# manifest small even for the largest crawls.
_BLOCKS_PER_SHARD = 10_000
# Block indexes store only key prefixes. A lookup may read extra blocks, but never misses a match.
_BOUND_CHARS = 200


def write_index(captures_df: DataFrame, folder: str, block_lines: int = 1000) -> None:
    """Index ``CAPTURE_SCHEMA`` rows in a new directory. The shard manifest is written last."""
    sort_cols = ["key", "timestamp", "filename", "offset"]
    sorted_df = captures_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    manifest_ddl = "first string, last string, blocks string, directory string"
    manifest_df = map_partitions(
        sorted_df, partial(_write_shards, folder, block_lines), manifest_ddl
    )
    manifest_df.write.parquet(f"{folder}/shards")


def find_captures(ranges: DataFrame, folder: str) -> DataFrame:
    """Return the captures with keys from ``low`` to ``high`` inclusive, for each distinct range."""
    spark = ranges.sparkSession
    manifest = sorted(map(tuple, spark.read.parquet(f"{folder}/shards").collect()))
    shards = spark.sparkContext.broadcast(manifest)
    distinct_ranges_df = ranges.select("low", "high").dropna().distinct()
    routed_df = (
        map_partitions(
            distinct_ranges_df,
            partial(_route_to_shards, shards),
            "shard int, low string, high string",
        )
        .repartition(F.col("shard"))
        .sortWithinPartitions("shard", "low")
    )
    return map_partitions(
        routed_df, partial(_search_shards, folder, shards), CAPTURE_SCHEMA
    )


def _write_shards(
    folder: str, block_lines: int, captures: Iterator[tuple]
) -> Iterator[tuple]:
    blocks = batched(captures, block_lines)
    for first_block in blocks:
        block_index: list[tuple] = []
        shard_blocks = chain([first_block], islice(blocks, _BLOCKS_PER_SHARD - 1))
        data_file = write_file(
            folder, ".cdxj.gz", _compress_blocks(shard_blocks, block_index)
        )
        index_file = write_file(folder, ".idx", [json.dumps(block_index).encode()])
        yield block_index[0][0], block_index[-1][1], data_file, index_file


def _compress_blocks(
    blocks: Iterator[tuple], block_index: list[tuple]
) -> Iterator[bytes]:
    """Yield each block as a gzip member, appending its key and byte ranges to ``block_index``."""
    offset = 0
    for block in blocks:
        member = gzip.compress(
            "".join(_format_cdxj_line(*capture) for capture in block).encode(),
            6,
            mtime=0,
        )
        first_key, last_key = block[0][0], block[-1][0]
        block_index.append(
            (first_key[:_BOUND_CHARS], last_key[:_BOUND_CHARS], offset, len(member))
        )
        offset += len(member)
        yield member


def _format_cdxj_line(
    key: str, timestamp: str, filename: str, offset: int, length: int
) -> str:
    location = {"filename": filename, "offset": offset, "length": length}
    return f"{key} {timestamp} {json.dumps(location)}\n"


def _find_overlapping(entries: Sequence[Sequence], low: str, high: str) -> range:
    """Binary search sorted (first, last, ...) entries for the indices that overlap a key range."""
    return range(
        bisect_left(entries, low[:_BOUND_CHARS], key=itemgetter(1)),
        bisect_right(entries, high[:_BOUND_CHARS], key=itemgetter(0)),
    )


def _route_to_shards(shards: Broadcast, ranges: Iterator[tuple]) -> Iterator[tuple]:
    for low, high in ranges:
        yield from (
            (shard_id, low, high)
            for shard_id in _find_overlapping(shards.value, low, high)
        )


def _search_shards(
    folder: str, shards: Broadcast, ranges: Iterator[tuple]
) -> Iterator[tuple]:
    @lru_cache(maxsize=4)
    def read_block(*byte_range: str | int) -> list[list[str]]:
        (member,) = read_ranges(folder, [byte_range])
        return [
            line.split(" ", 2)
            for line in gzip.decompress(member).decode().split("\n")[:-1]
        ]

    for shard_id, shard_ranges in groupby(ranges, itemgetter(0)):
        _, _, data_file, index_file = shards.value[shard_id]
        block_index = json.loads(read_file(folder, index_file))
        for _, low, high in shard_ranges:
            for block_id in _find_overlapping(block_index, low, high):
                lines = read_block(data_file, *block_index[block_id][2:])
                start = bisect_left(lines, low, key=itemgetter(0))
                end = bisect_right(lines, high, key=itemgetter(0))
                for key, timestamp, location in lines[start:end]:
                    yield key, timestamp, *json.loads(location).values()
