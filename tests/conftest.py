import os
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from coldlake.lake import Lake
from coldlake.runtime import clone_session
from tests.support import FolderZone, TableZone


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a time zone with DST and a half-hour offset, which must not affect any job.

    Failed tasks are retried once, to mimic task retries on a cluster.
    """
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    """A regular export and, if available, an edge-case export with extra nulls and duplicates."""
    folder = data_root / request.param
    if request.param == "odd" and not folder.exists():
        pytest.skip("no export with odd rows")
    return str(folder)


@pytest.fixture(scope="session")
def empty_export(small_export, tmp_path_factory):
    """An export whose tables have the regular schemas but no rows."""
    folder = tmp_path_factory.mktemp("empty_export")
    for table_path in Path(small_export).glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), folder / table_path.name
        )
    return str(folder)


@pytest.fixture(scope="session")
def small_export(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), f"test_{uuid4().hex}")


@pytest.fixture(params=[FolderZone, TableZone], ids=["folder", "table"])
def zone(request, spark, tmp_path):
    """An empty landing zone, parametrized over the folder and table implementations."""
    return request.param(spark, tmp_path / "landing")


@pytest.fixture(scope="session")
def large_cluster(spark):
    """A session that simulates scale on small data: no auto-broadcast and tiny AQE partitions."""
    return clone_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1000,
        },
    )
