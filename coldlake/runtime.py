"""Spark session utilities: shared scratch storage, configuration and concurrent jobs."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldlake.files import FileSystemClient

# Spark's minimum file split size is 4 MB, so below this threshold half the cores sit idle.
_MIN_BYTES_PER_CORE = 2 * 1024 * 1024

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return FileSystemClient(spark).temporary_folder(
        _get_shared_folder(spark), "coldlake"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that this thread materialized inside the block."""
    with FileSystemClient(spark).disposable_folder(
        _get_shared_folder(spark), "coldlake"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def written(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows as Parquet and read them back. The folder must not already exist."""
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it is computed only once.

    The result survives executor loss. Its actual size is known, so Spark broadcasts it only
    if it is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return written(rows, _new_result_folder(rows.sparkSession))


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate data it materialized."""
    folder = _new_result_folder(spark)
    with scratch_scope(spark):
        return written(build_df(), folder)


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names to Python."""
    return len(df._jdf.inputFiles())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark takes these rows to be under ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def underutilizes_cores(df: DataFrame) -> bool:
    """Return whether a scan's input is too small to keep half the cores busy.

    The split count would be misleading: one full file plus a few tiny ones is effectively one task.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return _estimate_size_bytes(df) < _MIN_BYTES_PER_CORE * num_cores


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before costly parsing. Leave large scans as is."""
    if underutilizes_cores(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Create a session on the same catalog with config overrides. The original is unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A builder can leave cluster-wide settings in a session, where they have no effect.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, str(value))
    return session


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small job report DataFrame from rows and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently[Item, Result](
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run one independent Spark job per item. All jobs finish before any failure is raised."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode.

    A cluster requires a checkpoint directory because its executors share no other folder.
    """
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _new_result_folder(spark: SparkSession) -> str:
    return f"{_scope_folder.get() or create_scratch_folder(spark)}/rows-{uuid4().hex}"


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
