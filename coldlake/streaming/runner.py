"""Write a stream to a lake table until all available input is processed."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from coldlake.lake import Part, Table
from coldlake.lake.merging import compact_key_patches, upsert_by_day, upsert_by_key
from coldlake.runtime import materialize, scratch_scope

log = logging.getLogger(__name__)

# State is never evicted, because arbitrarily late rows still count, so keep it on disk in RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Starting a stream sets up PySpark's callbacks and reads the session config, so only one thread
# may do it at a time.
_START_LOCK = Lock()


def append_stream(
    table: Table,
    stream_df: DataFrame,
    transform_batch: Callable[[DataFrame], DataFrame] | None = None,
) -> list[Part]:
    """Append a stream to a table exactly once, and return the appended parts.

    Each micro-batch has its own idempotency tag, so a batch written just before an interruption is
    not written again. ``transform_batch`` converts a batch to table rows. It receives a materialized
    copy, so the source is read only once however many actions it triggers.
    """

    batch_counter = count()

    def write_batch(batch_df: DataFrame, tag: str) -> Part:
        output_df = (
            transform_batch(materialize(batch_df)) if transform_batch else batch_df
        )
        # Only the first batch of a run can be a replay.
        return table.append(output_df, tag, is_new=next(batch_counter) > 0)

    parts = _process_pending_batches(stream_df, table.checkpoint, "append", write_batch)
    log.info("appended %d rows to %s", sum(part.rows for part in parts), table.name)
    return parts


def upsert_stream(
    table: Table,
    aggregate_df: DataFrame,
    keys: Sequence[str],
    by_day_of: str | None = None,
) -> None:
    """Upsert the changed groups of a streaming aggregation into a table.

    Each batch holds the full value of every changed group rather than a delta, so replays are
    idempotent and old input is never reread. Null keys are grouped like any other value.

    If ``by_day_of`` names a timestamp key, each batch rewrites the affected days. Otherwise
    batches are written as patches, which are compacted into the table once at the end of the run.
    """

    def write_batch(batch_df: DataFrame, _tag: str) -> int:
        if by_day_of:
            return upsert_by_day(table, batch_df, keys, by_day_of)
        return upsert_by_key(table, batch_df, keys)

    row_counts = _process_pending_batches(
        aggregate_df, table.checkpoint, "update", write_batch
    )
    compact_key_patches(table)
    table.create(aggregate_df.schema)
    log.info("upserted %d rows into %s", sum(row_counts), table.name)


def _process_pending_batches[Outcome](
    stream_df: DataFrame,
    checkpoint: str,
    output_mode: str,
    write_batch: Callable[[DataFrame, str], Outcome],
) -> list[Outcome]:
    """Call ``write_batch`` with each pending batch and a tag that is stable across replays."""
    outcomes, errors = [], []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint, so a new checkpoint cannot reuse old tags.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        try:
            with scratch_scope(batch_df.sparkSession):
                outcomes.append(write_batch(batch_df, f"{query_id}-{batch_id}"))
        except Exception as error:
            errors.append(error)
            raise

    with _START_LOCK, _temporary_conf_defaults(stream_df.sparkSession, _STATE_SETTINGS):
        writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(
            output_mode
        )
        query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        # Spark reports a failed batch's error only as text; callers need the original exception.
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()
    return outcomes


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that the session has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
