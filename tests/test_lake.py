import atexit
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from coldlake.files import FileSystemClient
from coldlake.lake import Lake, scratch_lake
from coldlake.lake.compaction import compact
from coldlake.lake.positions import current_position, written_after, written_in
from coldlake.lake.storage import storage_report
from coldlake.operators.schemas import SchemaConflictError
from coldlake.runtime import (
    run_concurrently,
    materialize,
    materialize_result,
    create_scratch_folder,
    clone_session,
    repartition_if_small,
)
from tests.support import (
    SimulatedCrash,
    assert_rows,
    assert_same_rows,
    create_df,
    rows_of,
    crash_after,
)


def create_numbers_df(spark, *values):
    return create_df(spark, "n int", *[(value,) for value in values])


def create_hashes_df(spark, num_rows, files):
    return spark.range(num_rows, numPartitions=files).selectExpr(
        "sha2(string(id), 256) AS text"
    )


def read_folder_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def reopen_lake(lake):
    for name in lake.catalog.names():
        lake.catalog.unregister(name)
    return Lake(lake.spark, lake.root, lake.catalog.database)


def test_overwrite_preserves_column_order_and_adds_new_columns(spark, lake):
    table = lake.table("things")
    table.overwrite(create_df(spark, "id string, old string", ("1", "x")))
    table.overwrite(create_df(spark, "new int, ID string", (5, "2")))
    catalog_df = spark.table(f"{lake.catalog.database}.things")
    assert catalog_df.dtypes == [("id", "string"), ("old", "string"), ("new", "int")]
    assert_rows(catalog_df, ("2", None, 5))


def test_overwrite_merges_nested_schemas(spark, lake):
    table = lake.table("things")
    table.overwrite(
        spark.sql("SELECT struct(1 AS a, 2 AS b) AS s, array(struct(1 AS a)) AS l")
    )
    select_sql = "SELECT if(id = 0, struct(3 AS c, 4 AS a), NULL) AS s, array(struct(5 AS c)) AS l"
    table.overwrite(spark.sql(f"{select_sql} FROM range(2)"))
    elements = [{"a": None, "c": 5}]
    assert_rows(table.read(), ({"a": 4, "b": None, "c": 3}, elements), (None, elements))


@pytest.mark.parametrize("write", ["overwrite", "append"])
def test_type_change_raises_schema_conflict_with_field_name(spark, lake, write):
    table = lake.table("things")
    table.overwrite(spark.sql("SELECT struct('1' AS id) AS inner"))
    with pytest.raises(SchemaConflictError, match=r"inner\.id is string"):
        getattr(table, write)(spark.sql("SELECT struct(1 AS id) AS inner"))
    assert_rows(table.read(), ({"id": "1"},))


def test_overwrite_optionally_skips_empty_input(spark, lake):
    table = lake.table("things")
    assert table.overwrite(create_numbers_df(spark), unless_empty=True).count() == 0
    assert not table.exists()
    table.overwrite(create_numbers_df(spark, 1))
    table.overwrite(create_df(spark, "other int"), unless_empty=True)
    assert_rows(table.read(), (1,))
    table.overwrite(create_numbers_df(spark))
    assert_rows(table.read())


def test_reader_keeps_snapshot_after_overwrite(spark, lake):
    table = lake.table("things")
    table.overwrite(create_numbers_df(spark, 1, 2))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("n", F.col("n") + 10))
    assert_rows(snapshot_df, (1,), (2,))
    assert_rows(table.read(), (11,), (12,))


@pytest.mark.parametrize("write", ["overwrite", "append"])
def test_failed_write_exposes_no_partial_data(spark, lake, write):
    table = lake.table("things")
    table.overwrite(create_numbers_df(spark, 1))
    fail_last_task_expr = "int(if(id = 3, raise_error('no'), id)) AS n"
    failing_df = spark.range(4, numPartitions=4).selectExpr(fail_last_task_expr)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        getattr(table, write)(failing_df)
    assert_rows(lake.table("things").read(), (1,))


def test_task_retries_do_not_duplicate_rows(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(1000, numPartitions=4)
    table = lake.table("things")
    assert table.append(df.mapInArrow(fail_first_attempt, df.schema)).rows == 1000
    assert_same_rows(table.read(), df)


def test_recovers_from_crash_before_catalog_update(spark, lake, monkeypatch):
    table = lake.table("things")
    table.overwrite(create_numbers_df(spark, 1))
    crash_after(monkeypatch, "publish", FileSystemClient)
    with pytest.raises(SimulatedCrash):
        table.overwrite(create_numbers_df(spark, 2))
    assert_rows(table.read(), (1,))
    assert_rows(lake.table("things").read(), (2,))


def test_append_adds_columns_without_rewriting_existing_rows(spark, lake):
    table = lake.table("things")
    table.append(create_numbers_df(spark, 1))
    files_before = set(table.read().inputFiles())
    position = current_position(table)
    new_part = table.append(create_df(spark, "word string", ("a",)))
    assert files_before < set(table.read().inputFiles())
    flagged_df = table.read().select(
        "n", "word", written_in([new_part]), written_after(position)
    )
    assert_rows(flagged_df, (1, None, False, False), (None, "a", True, True))
    assert_rows(reopen_lake(lake).table("things").read(), (1, None), (None, "a"))


def test_tagged_append_is_idempotent_after_compaction(spark, lake):
    table = lake.table("things")
    parts = [
        table.append(create_numbers_df(spark, n), f"batch-{n}") for n in (1, 11, 2)
    ]
    compact(table)
    assert table.append(create_numbers_df(spark, 1), "batch-1") == parts[0]
    assert_rows(table.read(), (1,), (11,), (2,))
    assert_rows(table.read_parts(parts[1:]), (11,), (2,))


def test_root_path_supports_spaces_and_accents(spark, lake, tmp_path):
    table = Lake(spark, str(tmp_path / "lac gelé 100%"), lake.catalog.database).table(
        "things"
    )
    parts = [table.append(create_numbers_df(spark, n), f"batch-{n}") for n in (1, 2, 2)]
    assert compact(table).files_after == 1
    assert_rows(table.read(), (1,), (2,))
    assert_rows(table.read_parts(parts[2:]), (2,))


def test_append_does_not_modify_or_copy_external_folder(spark, lake, tmp_path):
    create_numbers_df(spark, 1).write.parquet(str(tmp_path / "theirs"))
    before = read_folder_contents(tmp_path / "theirs")
    lake.catalog.register("things", str(tmp_path / "theirs"))
    lake.table("things").append(create_numbers_df(spark, 2))
    assert_rows(lake.catalog.read("things"), (1,), (2,))
    assert read_folder_contents(tmp_path / "theirs") == before
    assert_rows(spark.read.parquet(lake.root, recursiveFileLookup=True), (2,))
    lake.table("things").append(create_df(spark, "word string", ("a",)))
    assert_rows(
        reopen_lake(lake).table("things").read(), (1, None), (2, None), (None, "a")
    )


def test_register_skips_existing_table_name(spark, lake, tmp_path):
    for value in (1, 2):
        create_numbers_df(spark, value).write.parquet(str(tmp_path / str(value)))
        assert lake.catalog.register("things", str(tmp_path / str(value))) == (
            value == 1
        )
    assert_rows(lake.catalog.read("things"), (1,))


def test_gold_table_cannot_reuse_bronze_table_name(spark, lake):
    lake.table("things").overwrite(create_numbers_df(spark, 1))
    with pytest.raises(ValueError, match="things belongs in bronze, not in gold"):
        lake.table("things", "gold")


def test_managed_table_cannot_be_unregistered_or_overwritten(spark, lake):
    create_numbers_df(spark, 1).write.saveAsTable(lake.catalog.qualified("things"))
    with pytest.raises(ValueError, match="not an external table"):
        lake.catalog.unregister("things")
    with pytest.raises(ValueError, match="not an external table"):
        lake.table("things").overwrite(create_numbers_df(spark, 2))
    assert_rows(lake.catalog.read("things"), (1,))


@pytest.mark.parametrize("name", ["a`; DROP TABLE b", "../a", ""])
def test_rejects_unsafe_table_names(lake, name):
    with pytest.raises(ValueError, match="no catalog name"):
        lake.table(name).exists()


def test_compaction_preserves_rows_and_is_idempotent(spark, lake):
    table = lake.table("things")
    df = spark.range(600, numPartitions=12).selectExpr("nullif(id % 5, 0) AS n")
    table.overwrite(df)
    assert compact(table) == ("things", 12, 1)
    files = table.read().inputFiles()
    assert compact(table) == ("things", 1, 1)
    assert table.read().inputFiles() == files
    assert_same_rows(table.read(), df)


def test_compaction_respects_target_file_size(spark, lake):
    table = lake.table("things")
    table.overwrite(create_hashes_df(spark, 24_000, files=24))
    assert compact(table, table.stored_bytes() // 4).files_after in (4, 5)


@pytest.mark.parametrize("home", ["lake", "elsewhere", "managed"])
def test_compaction_rewrites_only_small_files(spark, lake, tmp_path, home):
    df = create_hashes_df(spark, 100_000, files=10).union(
        create_hashes_df(spark, 25, files=25)
    )
    if home == "lake":
        lake.table("things").overwrite(df)
    elif home == "managed":
        df.write.saveAsTable(lake.catalog.qualified("things"))
    else:
        df.write.parquet(str(tmp_path / "theirs"))
        lake.catalog.register("things", str(tmp_path / "theirs"))
    table = lake.table("things")
    before = read_folder_contents(tmp_path)
    assert compact(table, 1024 * 1024) == ("things", 35, 11)
    assert compact(table, 1024 * 1024) == ("things", 11, 11)
    after = read_folder_contents(tmp_path)
    assert before.items() < after.items()
    assert sum(len(after[path]) for path in after.keys() - before.keys()) < 10_000
    assert_same_rows(table.read(), df)
    assert reopen_lake(lake).table("things").read().count() == 100_025


def test_default_target_file_size_is_independent_of_table_size(spark, lake):
    table = lake.table("things")
    table.overwrite(create_hashes_df(spark, 600_000, files=60))
    assert compact(table) == ("things", 60, 1)


def test_interleaved_appends_and_compactions_preserve_rows(spark, lake):
    table = lake.table("things")
    expected_df = create_hashes_df(spark, 20_000, files=1)
    table.overwrite(expected_df)
    for num_rows, target_bytes, files_after in [
        (6, 20_000, 2),
        (900, 20_000, 5),
        (9, 200_000, 2),
        (3, 8000, 3),
    ]:
        table.append(create_hashes_df(spark, num_rows, files=3), f"batch-{num_rows}")
        assert compact(table, target_bytes).files_after == files_after
        table.append(create_hashes_df(spark, num_rows, files=3), f"batch-{num_rows}")
        expected_df = expected_df.union(create_hashes_df(spark, num_rows, files=3))
        assert_same_rows(table.read(), expected_df)


def test_compacts_view_backed_table_after_overwrite(spark, lake):
    table = lake.table("things")
    df = create_hashes_df(spark, 20_000, 1).union(create_hashes_df(spark, 3, files=3))
    for _ in range(2):
        table.overwrite(df)
        assert compact(table, 100_000) == ("things", 4, 2)
        assert_same_rows(table.read(), df)


def test_readers_never_see_both_compacted_and_source_files(spark, lake, monkeypatch):
    table = lake.table("things")
    table.overwrite(create_hashes_df(spark, 20_000, files=1))
    reader_session = clone_session(spark, {})
    for expected_count in (20_003, 20_006):
        table.append(create_hashes_df(spark, 3, files=3))
        assert (
            reader_session.table(lake.catalog.qualified("things")).count()
            == expected_count
        )
        crash_after(monkeypatch, "publish", FileSystemClient)
        with pytest.raises(SimulatedCrash):
            compact(table, 100_000)
        assert table.read_with({}).count() == expected_count
        assert lake.table("things").read().count() == expected_count
        assert (
            reader_session.table(lake.catalog.qualified("things")).count()
            == expected_count
        )


@pytest.mark.parametrize("target", [None, 100_000], ids=["all files", "some files"])
def test_compaction_preserves_partition_column(spark, lake, tmp_path, target):
    df = spark.range(20_003, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS text", "int(least(id, 3)) AS day"
    )
    df.write.partitionBy("day").parquet(str(tmp_path / "theirs"))
    lake.catalog.register("things", str(tmp_path / "theirs"))
    table = lake.table("things")
    assert_same_rows(table.read(), df)
    assert compact(table, target) == ("things", 4, 2 if target else 1)
    table.append(df.filter("day = 0"))
    assert_same_rows(table.read(), df.union(df.filter("day = 0")))


def test_table_stays_readable_during_nested_schema_evolution(spark, lake, monkeypatch):
    table, seen = lake.table("things"), set()
    versions = [
        spark.sql(f"SELECT struct({n} AS a, 0 AS field{n}) AS s") for n in range(3)
    ]
    table.overwrite(versions[0])
    original_sql = spark.sql

    def execute_and_read_table(*args):
        result = original_sql(*args)
        seen.update(
            rows_of(spark.table(lake.catalog.qualified("things")).select("s.a"))
        )
        return result

    monkeypatch.setattr(spark, "sql", execute_and_read_table)
    for df in versions[1:]:
        table.overwrite(df)
    monkeypatch.undo()
    assert seen == {(0,), (1,), (2,)}
    assert lake.catalog.names() == ["things"]
    assert lake.catalog.unregister("things")
    assert spark.catalog.listTables(f"{lake.catalog.database}__folders") == []


def test_scratch_database_is_dropped_at_exit(spark, monkeypatch):
    exit_handlers = []
    monkeypatch.setattr(atexit, "register", exit_handlers.append)
    lake = scratch_lake(spark)
    lake.table("things").overwrite(create_numbers_df(spark, 1))
    exit_handlers[0]()
    assert not spark.catalog.databaseExists(lake.catalog.database)


def test_materialize_result_deletes_only_its_intermediate_files(spark):
    def get_input_paths(df):
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    def build_result():
        intermediate_df = materialize(outer_df)
        intermediate_paths.extend(get_input_paths(intermediate_df))
        return intermediate_df

    outer_df = materialize(create_numbers_df(spark, 1))
    intermediate_paths = []
    assert_rows(materialize_result(spark, build_result).union(outer_df), (1,), (1,))
    assert intermediate_paths and not any(map(Path.exists, intermediate_paths))


def test_interrupted_compaction_keeps_original_files(spark, lake, monkeypatch):
    table = lake.table("things")
    table.overwrite(spark.range(4, numPartitions=4))
    files = table.read().inputFiles()
    crash_after(monkeypatch, "built_from")
    with pytest.raises(SimulatedCrash):
        compact(table)
    assert lake.table("things").read().inputFiles() == files


def test_storage_report_lists_superseded_versions(spark, lake):
    table = lake.table("things", "silver")
    for value in (1, 2):
        table.overwrite(create_numbers_df(spark, value))
    [(name, files, size, superseded_size, superseded)] = rows_of(
        storage_report(reopen_lake(lake))
    )
    assert (name, files, superseded) == ("things", 1, [f"{table.folder}/v000001"])
    assert size > 0
    assert superseded_size > 0


def test_storage_report_does_not_reregister_dropped_table(spark, lake):
    lake.table("tokens").overwrite(create_numbers_df(spark, 1))
    lake.catalog.unregister("tokens")
    assert_rows(storage_report(lake).select("table_name", "files"), ("tokens", 1))
    assert lake.catalog.names() == []


def test_small_table_is_repartitioned_regardless_of_file_count(spark, lake):
    table = lake.table("things")
    cores = spark.sparkContext.defaultParallelism
    table.overwrite(spark.range(100 * cores, numPartitions=1))
    table.append(spark.range(cores, numPartitions=cores))
    partition_counts_df = (
        repartition_if_small(table.read()).groupBy(F.spark_partition_id()).count()
    )
    assert max(count for _, count in rows_of(partition_counts_df)) <= 100 + cores


def test_cloned_session_inherits_parent_config(spark):
    parent = clone_session(spark, {"spark.sql.shuffle.partitions": 3})
    parent._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "2g"
    )
    child = clone_session(parent, {"spark.sql.ansi.enabled": "false"})
    assert child.conf.get("spark.sql.shuffle.partitions") == "3"
    assert parent.conf.get("spark.sql.ansi.enabled") == "true"


def test_scratch_folder_is_under_shared_checkpoint_dir(spark, tmp_path):
    session = clone_session(spark, {})
    checkpoint_dir = session.conf.get("spark.checkpoint.dir", None)
    scratch_dir = urlparse(create_scratch_folder(session)).path
    assert Path(scratch_dir).is_dir()
    assert checkpoint_dir is None or scratch_dir.startswith(
        urlparse(checkpoint_dir).path
    )
    assert_rows(materialize(create_numbers_df(session, 1)), (1,))


def test_failed_job_does_not_cancel_other_jobs(spark):
    completed = []

    def job(item):
        if item == 0:
            raise SimulatedCrash
        completed.append(item)

    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, job, range(4), at_once=1)
    assert completed == [1, 2, 3]
