"""Report storage usage and superseded version folders for a lake's tables."""

from pyspark.sql import DataFrame

from coldlake.lake.tables import Lake, Table
from coldlake.runtime import run_concurrently, create_report_df

_REPORT_SCHEMA = """
    table_name string, files bigint, bytes bigint,
    superseded_bytes bigint, superseded_folders array<string>
"""


def storage_report(lake: Lake) -> DataFrame:
    """Report each stored table's file count, size in bytes and remaining superseded versions.

    Jobs never delete superseded versions. Once a run has finished and no readers are using them,
    they can be expired by the storage system's retention policy.
    """
    spark = lake.spark
    get_folder_size = lake.files.bytes_in

    def collect_table_stats(table: Table) -> tuple:
        superseded_folders = [
            f"{table.folder}/{version}" for version in table.versions()[:-1]
        ]
        current_stats = table.file_sizes().selectExpr("count(*)", "sum(size)").first()
        return (
            table.name,
            *current_stats,
            sum(map(get_folder_size, superseded_folders)),
            superseded_folders,
        )

    return create_report_df(
        spark,
        run_concurrently(spark, collect_table_stats, lake.stored_tables()),
        _REPORT_SCHEMA,
    )
