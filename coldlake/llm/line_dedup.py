"""Remove lines shared by many documents, using an index that supports upserts and deletes.

The index has three tables. ``references`` maps documents to their line keys, ``counts`` holds the
document frequency of each key, and ``filters`` stores the keys at or above the threshold in sharded
cuckoo filters. A key is inserted into its filter when its count reaches the threshold and deleted
when the count falls below it, so lines that are no longer common after a delete are kept again.
The filters only select candidates: a line is dropped only if its exact count confirms the match.

A line's key is a 128-bit BLAKE2 digest of the line after stripping surrounding whitespace and
lowercasing ASCII letters. Blank lines have no key and are always kept.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from hashlib import blake2b
from itertools import batched, chain, compress, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldlake.llm.batches import map_blocks, map_partitions, map_values
from coldlake.llm.cuckoo import KEY_BYTES, CuckooFilter, probe_sharded_filters
from coldlake.llm.rows import pack_columns, unpack_columns
from coldlake.llm.text import to_utf8
from coldlake.operators.joins import lookup_join
from coldlake.runtime import (
    materialize,
    materialize_result,
    create_report_df,
    get_shuffle_partitions,
)

_TABLE_SCHEMAS = {
    "references": "doc_id long, key binary",
    "counts": "key binary, n_docs long",
    "filters": "shard long, filter binary",
}
_SETTINGS = ("min_docs", "buckets", "shards")
_TAGGED_KEYS_SCHEMA = "tag long, key binary"
_RESULT_SCHEMA = "n_lines long, n_dropped long, kept_text string"
_KEY_BATCH_SIZE = 65_536
# Task memory per key, including its object header and hash table overhead.
_BYTES_PER_SET_ENTRY = 128


@dataclass(frozen=True)
class LineIndex:
    """An immutable index snapshot. Inserts and deletes return a new one and leave this one usable.

    Attributes:
        min_docs: Minimum number of documents that must contain a key for it to be common.
        buckets: Number of buckets in each shard's filter, at eight bytes per bucket.
        shards: Number of filters. Doubles whenever the common keys exceed their capacity.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_docs: int
    buckets: int
    shards: int

    @classmethod
    def empty(
        cls, spark: SparkSession, min_docs: int = 10, buckets: int = 2**15
    ) -> "LineIndex":
        """Create an empty index."""
        if min_docs < 1:
            raise ValueError("min_docs must be at least 1")
        tables = {
            name: create_report_df(spark, [], schema)
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**tables, min_docs=min_docs, buckets=buckets, shards=4)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load an index from a directory written by ``save``."""
        tables = {name: spark.read.parquet(f"{path}/{name}") for name in _TABLE_SCHEMAS}
        return cls(**tables, **spark.read.parquet(f"{path}/settings").first().asDict())

    def save(self, path: str) -> None:
        """Write the index to a new directory, settings last so a partial write cannot be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        values = [getattr(self, name) for name in _SETTINGS]
        schema = ", ".join(f"{name} long" for name in _SETTINGS)
        settings = create_report_df(self.counts.sparkSession, [values], schema)
        settings.write.parquet(f"{path}/settings")

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Upsert documents (``doc_id``, ``text``) and return the updated index.

        Rows that share an id are one document, so duplicate rows and repeated calls count once.
        Rows with a null id are ignored, since they could never be deleted.
        """
        texts = docs.select(F.col("doc_id").cast("long"), to_utf8("text")).filter(
            "doc_id IS NOT NULL"
        )
        added_refs = map_partitions(
            texts, _iter_line_keys, _TABLE_SCHEMAS["references"]
        ).distinct()
        return self._changed(docs, materialize(added_refs))

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Delete documents by ``doc_id`` and return the updated index. No text is required."""
        return self._changed(docs, self.references.limit(0))

    def dedup(
        self, docs: DataFrame, broadcast_bytes: int = 32 * 1024 * 1024
    ) -> DataFrame:
        """Add ``n_lines``, ``n_dropped`` and ``kept_text`` (``text`` with common lines removed).

        If the filters and their false positives fit within ``broadcast_bytes``, both are broadcast
        and no text is shuffled. Otherwise the keys are co-partitioned with the filters, and the
        confirmed matches are joined back to the texts.

        A null or empty text counts as one empty line, and texts are never truncated. Every row is
        cleaned and returned, including duplicates and rows with a null ``doc_id``, whether or not
        it was indexed. The added columns overwrite existing columns of the same name.
        """
        remaining_bytes = broadcast_bytes - (
            self.filters.agg(F.sum(F.octet_length("filter"))).first()[0] or 0
        )
        if remaining_bytes > 0:
            sc = docs.sparkSession.sparkContext
            filters_by_shard = {
                shard: bytes(data) for shard, data in self.filters.collect()
            }
            filters = sc.broadcast((self.buckets, self.shards, filters_by_shard))
            text = to_utf8("text")
            common_keys = self._common(self.counts)
            candidates = map_partitions(
                docs.select(text), partial(_probe_texts, filters), "key binary"
            )
            false_positives_df = materialize(
                candidates.distinct().join(common_keys, "key", "left_anti")
            )
            if false_positives_df.count() * _BYTES_PER_SET_ENTRY <= remaining_bytes:
                false_positives = sc.broadcast(
                    {bytes(key) for (key,) in false_positives_df.collect()}
                )
                return map_blocks(
                    docs,
                    [text],
                    partial(_dedup_block, filters, false_positives),
                    _RESULT_SCHEMA,
                )
        return self._dedup_by_joins(docs)

    def _dedup_by_joins(self, docs: DataFrame) -> DataFrame:
        # Tag collisions are harmless: the colliding rows only receive each other's common keys.
        tag = F.xxhash64("doc_id", "text").alias("tag")

        def find_common_keys_by_tag() -> DataFrame:
            candidates = materialize(
                self._probed_in_shards(docs.select(tag, to_utf8("text")))
            )
            common_keys = materialize(self._common(self.counts))
            matches = lookup_join(candidates, common_keys, ["key"], "inner")
            return matches.groupBy("tag").agg(F.collect_set("key").alias("keys"))

        keys_by_tag = materialize_result(docs.sparkSession, find_common_keys_by_tag)
        joined = pack_columns(docs, tag).join(keys_by_tag, "tag", "left")
        deduped = map_values(
            joined, [to_utf8("row.text"), F.col("keys")], _dedup_text, _RESULT_SCHEMA
        )
        return unpack_columns(deduped, "n_lines", "n_dropped", "kept_text")

    def _changed(self, changed_docs: DataFrame, added_refs: DataFrame) -> "LineIndex":
        doc_ids = changed_docs.select(F.col("doc_id").cast("long")).distinct()
        removed_refs = self.references.join(doc_ids, "doc_id", "left_semi")
        updated_counts = materialize(
            self.counts.selectExpr("key", "n_docs AS before", "n_docs")
            .unionByName(added_refs.selectExpr("key", "0L AS before", "1L AS n_docs"))
            .unionByName(
                removed_refs.selectExpr("key", "0L AS before", "-1L AS n_docs")
            )
            .groupBy("key")
            .agg(F.sum("before").alias("before"), F.sum("n_docs").alias("n_docs"))
        )
        retained_refs = self.references
        if not removed_refs.isEmpty():
            retained_refs = materialize(
                retained_refs.join(doc_ids, "doc_id", "left_anti")
            )
        return replace(
            self._with_filters_for(updated_counts),
            references=retained_refs.unionByName(added_refs),
            counts=updated_counts.filter("n_docs > 0").select("key", "n_docs"),
        )

    def _with_filters_for(self, updated_counts: DataFrame) -> "LineIndex":
        """Insert or delete keys that crossed the threshold, or rebuild with more shards if full."""
        required_shards = math.ceil(
            self._common(updated_counts).count() / CuckooFilter.capacity(self.buckets)
        )
        if required_shards > self.shards:
            shards = 1 << (required_shards - 1).bit_length()
            resized_index = replace(self, shards=shards, filters=self.filters.limit(0))
            return resized_index._with_filters_for(
                updated_counts.withColumn("before", F.lit(0))
            )

        is_common = F.col("n_docs") >= self.min_docs
        changed_keys = updated_counts.filter(
            is_common != (F.col("before") >= self.min_docs)
        )
        shard_rows = (
            changed_keys.select(self._shard(), is_common.alias("enters"), "key")
            .unionByName(self.filters, allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions("shard", "enters", "key")
        )
        updated_filters = map_partitions(
            shard_rows, partial(_update_shards, self.buckets), _TABLE_SCHEMAS["filters"]
        )
        return replace(self, filters=materialize(updated_filters))

    def _probed_in_shards(self, texts: DataFrame) -> DataFrame:
        """Return the tags and keys of lines that match the filters, including false positives."""
        # Salt shards with hot keys, replicating the filter once per task's share of the lines.
        shard_load = materialize(
            self.counts.groupBy(self._shard()).agg(F.sum("n_docs").alias("lines"))
        )
        lines_per_task = (
            shard_load.agg(F.sum("lines")).first()[0] or 1
        ) / get_shuffle_partitions(texts.sparkSession)
        salt_counts = shard_load.select(
            "shard", F.ceil(F.col("lines") / lines_per_task).alias("lanes")
        )
        keys = materialize(
            map_partitions(texts, _iter_line_keys, _TAGGED_KEYS_SCHEMA).select(
                "*", self._shard()
            )
        )
        salt = F.pmod("tag", "lanes")
        salted_keys = lookup_join(keys, salt_counts, ["shard"], "inner").withColumn(
            "lane", salt
        )
        shard_filters = self.filters.join(salt_counts, "shard")
        shard_rows = (
            shard_filters.selectExpr(
                "shard", "explode(sequence(0, lanes - 1)) AS lane", "filter"
            )
            .unionByName(salted_keys, allowMissingColumns=True)
            .repartition("shard", "lane")
            .sortWithinPartitions("shard", F.isnull("filter"))
            .select("shard", "filter", "tag", "key")
        )
        return map_partitions(
            shard_rows, partial(_probe_shards, self.buckets), _TAGGED_KEYS_SCHEMA
        )

    def _common(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("n_docs") >= self.min_docs).select("key")

    def _shard(self) -> Column:
        prefix = F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("long")
        return (prefix % self.shards).alias("shard")


def dedup_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Index the documents and remove every line that appears in at least ``min_docs`` of them.

    See ``LineIndex.insert`` and ``LineIndex.dedup`` for the output columns and edge cases.
    """
    return LineIndex.empty(docs.sparkSession, min_docs).insert(docs).dedup(docs)


def _hash_line(line: bytes) -> bytes | None:
    stripped = line.strip()
    return (
        blake2b(stripped.lower(), digest_size=KEY_BYTES).digest() if stripped else None
    )


def _iter_line_keys(texts: Iterator[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
    for text_id, text in texts:
        yield from (
            (text_id, key)
            for key in dict.fromkeys(map(_hash_line, text.split(b"\n")))
            if key
        )


def _build_result(lines: list[bytes], kept_lines: list[bytes]) -> tuple[int, int, str]:
    return (
        len(lines),
        len(lines) - len(kept_lines),
        b"\n".join(kept_lines).decode(errors="replace"),
    )


def _dedup_text(text: bytes, keys: list[bytes] | None) -> tuple[int, int, str]:
    lines = text.split(b"\n")
    common_keys = set(keys or ())
    return _build_result(
        lines,
        [
            line
            for line in lines
            if not common_keys or _hash_line(line) not in common_keys
        ],
    )


def _dedup_block(
    filters: Broadcast, false_positives: Broadcast, texts: pa.Array
) -> list[pa.Array]:
    doc_lines = [text.split(b"\n") for text in texts.to_pylist()]
    keys = {line: _hash_line(line) for line in set(chain.from_iterable(doc_lines))}
    common_keys = set(_candidate_keys(filters, keys.values())) - false_positives.value
    results = (
        _build_result(lines, [line for line in lines if keys[line] not in common_keys])
        for lines in doc_lines
    )
    return [pa.array(values) for values in zip(*results)]


def _candidate_keys(
    filters: Broadcast, keys: Iterable[bytes | None]
) -> Iterator[bytes]:
    distinct_keys = list(set(keys) - {None})
    return compress(distinct_keys, probe_sharded_filters(distinct_keys, *filters.value))


def _update_shards(buckets: int, rows: Iterator[tuple]) -> Iterator[tuple[int, bytes]]:
    """Update each shard's filter. Expects the stored filter first, then deletes, then inserts."""
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        cuckoo = CuckooFilter(buckets)
        for (is_insert, filter_bytes), group in groupby(shard_rows, itemgetter(1, 3)):
            if filter_bytes:
                cuckoo = CuckooFilter(buckets, filter_bytes)
            else:
                (cuckoo.insert if is_insert else cuckoo.delete)(
                    [key for _, _, key, _ in group]
                )
        yield shard, cuckoo.to_bytes()


def _probe_texts(filters: Broadcast, texts: Iterator[tuple]) -> Iterator[tuple]:
    lines = chain.from_iterable(text.split(b"\n") for (text,) in texts)
    for keys in batched(map(_hash_line, lines), _KEY_BATCH_SIZE):
        yield from zip(_candidate_keys(filters, keys))


def _probe_shards(buckets: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Probe each shard's filter. Expects its filter replicas first, if any, then the keys."""
    for _, shard_rows in groupby(rows, itemgetter(0)):
        cuckoo = CuckooFilter(buckets)
        for filter_bytes, group in groupby(shard_rows, itemgetter(1)):
            if filter_bytes:
                cuckoo = CuckooFilter(buckets, filter_bytes)
                continue
            for batch in batched(map(itemgetter(2, 3), group), _KEY_BATCH_SIZE):
                yield from compress(batch, cuckoo.contains([key for _, key in batch]))
