"""Parquet tables with atomic overwrites and appends, so readers never see partial writes.

Spark writes to a staging directory, which is then committed with a single rename::

    <root>/<layer>/<database>/<table>/v000001/000000-added/        initial write
                                     /v000001/000001-added-<tag>/  append
                                     /v000002/000000-rewritten/    overwrite

The catalog points to the latest version; see ``versions`` for its layout. Older versions are
retained for in-flight readers. Requires a file system with atomic directory renames and a single
writer per table at a time.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coldlake.declared import DEFAULT_DATABASE
from coldlake.files import FileSystemClient
from coldlake.functions.text import quoted
from coldlake.lake.catalog import Catalog, read_folder, scratch_database_name
from coldlake.lake.versions import (
    DAY_PARTITION_COLUMN,
    DAYS,
    ORIGIN,
    PATCHES,
    PatchRule,
    FileSelection,
    Version,
    epoch_day,
)
from coldlake.operators.schemas import (
    conform_to_schema,
    create_empty_df,
    is_same_type,
    merge_schemas,
)
from coldlake.runtime import (
    count_input_files,
    create_scratch_folder,
    clone_session,
    written,
)

LAYERS = ("bronze", "silver", "gold", "quarantine")

_BUILT_FROM_PREFIX = "_built_from-"
_FILE_METADATA_EXPR = "struct(_metadata.file_path, _metadata.file_size)"


class Part(NamedTuple):
    """The result of an append: its relative path (``version/part``) and row count."""

    folder: str
    rows: int


class Lake:
    """The tables of one database, stored under a common root directory."""

    def __init__(
        self, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE
    ):
        self.spark = spark
        self.files = FileSystemClient(spark)
        self.root = self.files.qualified(root)
        self.catalog = Catalog(spark, database, f"{self.root}/_managed/{database}")
        # Concurrent jobs may open the same table, but only one may register it.
        self._opening = Lock()

    def table(self, name: str, layer: str | None = None) -> "Table":
        """Open a table, which does not have to exist yet.

        If the table has stored data, its catalog entry is synced to the latest version. This
        recovers a write that failed just before the catalog update, and populates a new catalog.

        Args:
            name: The table name. Unique across layers, since they all share one database.
            layer: The required layer. Defaults to the table's current layer, or bronze if new.
        """
        layer_paths = {
            lyr: f"{self._layer_folder(lyr)}/{name.lower()}" for lyr in LAYERS
        }
        allowed_layers = [
            lyr for lyr in LAYERS if self.files.exists(layer_paths[lyr])
        ] or LAYERS
        if layer and layer not in allowed_layers:
            raise ValueError(
                f"{name} belongs in {' or '.join(allowed_layers)}, not in {layer}"
            )
        table = Table(self, name, layer_paths[layer or allowed_layers[0]])
        with self._opening:
            table.register_newest()
        return table

    def stored_tables(self) -> list["Table"]:
        """List the tables with data under the root, without re-registering dropped ones."""
        tables = [
            Table(self, name, f"{layer_path}/{name}")
            for layer_path in map(self._layer_folder, LAYERS)
            for name in self.files.names_in(layer_path)
        ]
        return [table for table in tables if table.versions()]

    def _layer_folder(self, layer: str) -> str:
        return f"{self.root}/{layer}/{self.catalog.database.lower()}"


def scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in scratch space, with its own database, for trial runs of jobs."""
    return Lake(
        spark,
        create_scratch_folder(spark),
        scratch_database_name(spark, DEFAULT_DATABASE),
    )


class Table:
    """A table in a lake, opened with ``Lake.table``.

    A table already registered at an external Parquet location can also be opened. That location
    is treated as read-only and remains part of the table until a full overwrite.
    """

    def __init__(self, lake: Lake, name: str, folder: str):
        self.lake = lake
        self.spark = lake.spark
        self.name = name
        self.folder = folder
        self.checkpoint = f"{folder}/_checkpoint"
        self._catalog = lake.catalog
        self._files = lake.files

    def exists(self) -> bool:
        return self._catalog.has(self.name)

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self._catalog.read(self.name)

    def read_with(self, spark_conf: Mapping[str, object]) -> DataFrame:
        """Like ``read``, with Spark config overrides for this scan and derived DataFrames."""
        return clone_session(self.spark, spark_conf).table(
            self._catalog.qualified(self.name)
        )

    def read_files(self, spark_conf: Mapping[str, object] | None = None) -> DataFrame:
        """Read the base rows and their file ``_metadata``, without applying day or key patches."""
        session = clone_session(self.spark, spark_conf) if spark_conf else self.spark
        version = self.newest()
        if not version or (version.is_plain and self._catalog.location(self.name)):
            return session.table(self._catalog.qualified(self.name)).select(
                "*", "_metadata"
            )
        select_list, resolve_table = self._query_terms(version, self.read().schema)
        return session.sql(
            version.base_query(
                f"{select_list}, {_FILE_METADATA_EXPR} AS _metadata", resolve_table
            )
        )

    def read_patched(self) -> DataFrame:
        """Read the latest rows for each patched day or key. Requires at least one such patch."""
        version = self.newest()
        return self.spark.sql(
            version.patch_query(*self._query_terms(version, self.read().schema))
        )

    def read_parts(self, parts: Iterable[Part]) -> DataFrame:
        """Read the rows written by the given appends, even after the table has been compacted."""
        schema = self.read().schema
        paths = [f"{self.folder}/{part.folder}" for part in parts if part.rows]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def file_sizes(self) -> DataFrame:
        """Return the ``size`` of each active data file, without opening any of them."""
        if version := self.newest():
            selections = version.base_files() + version.patch_files()
        elif location := self._catalog.location(self.name):
            selections = [FileSelection(location)]
        else:
            raise ValueError(f"{self.name} is no stored table")
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        size_dfs = (
            reader.load(path).filter(condition).selectExpr("length AS size")
            for path, condition in selections
        )
        return reduce(DataFrame.union, size_dfs)

    def stored_bytes(self) -> int:
        """Return the total size in bytes of the table's active data files."""
        return self.file_sizes().groupBy().sum().first()[0] or 0

    def built_from(self) -> str | None:
        """Return the ``built_from`` value of the most recent overwrite that set one."""
        marker = self._files.last_match(f"{self.folder}/v*/{_BUILT_FROM_PREFIX}*")
        return marker and marker.rpartition(_BUILT_FROM_PREFIX)[2]

    def versions(self) -> list[str]:
        """List the version directory names, oldest first."""
        return [
            name
            for name in self._files.names_in(self.folder)
            if re.fullmatch(r"v\d+", name)
        ]

    def newest(self) -> Version | None:
        versions = self.versions()
        return (
            Version.at(self._files, f"{self.folder}/{versions[-1]}")
            if versions
            else None
        )

    def adopt(self) -> None:
        """Create the first version of an external table, using its location as the origin.

        Data is copied only if the table is not exactly the Parquet files of one directory.
        """
        if self.versions() or not self.exists():
            return
        if self._catalog.is_partitioned(self.name):
            self._catalog.require_external(self.name)
        df = self.read()
        origin = self._catalog.location(self.name)
        staging_path = self._staging_folder()
        if self._catalog.is_parquet(self.name) and _reads_all_files(df, origin):
            self._files.write_text(f"{staging_path}/{ORIGIN}", origin)
            df = create_empty_df(self.spark, df.schema)
        written(df, f"{staging_path}/000000-added")
        self._publish(staging_path, "v000001", df.schema)

    def register_newest(self) -> None:
        """Point the catalog entry at the table's latest version, if there is one."""
        if version := self.newest():
            # Each part's schema is a superset of the schemas of earlier parts.
            schema = self.spark.read.parquet(
                f"{version.folder}/{version.parts[-1]}"
            ).schema
            self._register(version, schema)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.overwrite(create_empty_df(self.spark, schema))

    def overwrite(
        self, df: DataFrame, unless_empty: bool = False, built_from: str | None = None
    ) -> DataFrame:
        """Replace all rows and return the stored data. Keeps existing columns and adds new ones.

        Args:
            df: The new data, which may be derived from the table itself.
            unless_empty: If ``df`` is empty, do not modify or create the table.
            built_from: The ``position`` of the source table, stored alongside the data.

        Raises:
            SchemaConflict: The write would change a column's type. Nothing is written.
        """
        versions, df = self.versions(), self._widened(df)
        if not versions:
            self._catalog.require_external(self.name)
        staging_path = self._staging_folder()
        staged_df = written(
            df, f"{staging_path}/000000-{'rewritten' if versions else 'added'}"
        )
        if unless_empty and staged_df.isEmpty():
            return staged_df
        if built_from := built_from or self.built_from():
            self._files.touch(f"{staging_path}/{_BUILT_FROM_PREFIX}{built_from}")
        self._publish(
            staging_path, f"v{_next_sequence_number(versions):06d}", df.schema
        )
        return self.read()

    def append(
        self, df: DataFrame, tag: str | None = None, is_new: bool = False
    ) -> Part:
        """Append rows, adding any new columns, without rewriting existing data.

        Appends are idempotent per ``tag``, so replaying a streaming micro-batch is safe, even
        after compaction. ``is_new`` skips the lookup for an existing append with that tag.
        """
        suffix = f"added-{tag or uuid4().hex}"
        if (
            tag
            and not is_new
            and (
                existing_path := self._files.last_match(f"{self.folder}/v*/*-{suffix}")
            )
        ):
            self.register_newest()
            return Part(
                "/".join(existing_path.split("/")[-2:]),
                self.spark.read.parquet(existing_path).count(),
            )
        return (
            self._add_part(df, suffix)
            if self.exists()
            else self._add_first_part(df, suffix)
        )

    def patch(self, df: DataFrame, rule: PatchRule) -> None:
        """Write a patch that replaces the rows matched by ``rule``, without rewriting other rows.

        ``df`` must be non-empty and have the table's columns.
        """
        if not re.fullmatch(r"\w+(?:-\w+)*", rule.by, re.ASCII):
            raise ValueError(
                f"cannot patch by {rule.by!r}; use letters, digits and underscores"
            )
        version = self._version_to_extend(rule)
        staging_path = self._staging_folder()
        schema = self.read().schema
        if rule.kind == DAYS:
            with_day_df = df.selectExpr(
                "*", f"{epoch_day(rule.by)} AS {DAY_PARTITION_COLUMN}"
            )
            writer = with_day_df.hint(
                "rebalance", DAY_PARTITION_COLUMN
            ).write.partitionBy(DAY_PARTITION_COLUMN)
            writer.parquet(staging_path, compression="zstd")
        else:
            written(df, staging_path)
        patch_name = f"{version.next_number:06d}-{rule.kind}-{rule.by}"
        self._publish(staging_path, f"{version.name}/{PATCHES}/{patch_name}", schema)

    def _add_first_part(self, df: DataFrame, suffix: str) -> Part:
        version_name = f"v{_next_sequence_number(self.versions()):06d}"
        staging_path = self._staging_folder()
        row_count = written(df, f"{staging_path}/000000-{suffix}").count()
        self._publish(staging_path, version_name, df.schema)
        return Part(f"{version_name}/000000-{suffix}", row_count)

    def _add_part(self, df: DataFrame, suffix: str) -> Part:
        df = self._widened(df)
        staging_path = self._staging_folder()
        version = self._version_to_extend()
        part_path = f"{version.name}/{version.next_number:06d}-{suffix}"
        if row_count := written(df, staging_path).count():
            self._publish(staging_path, part_path, df.schema)
        return Part(part_path, row_count)

    def _version_to_extend(self, rule: PatchRule | None = None) -> Version:
        """Return the latest version, compacting first if its row patches use a different rule."""
        if not self.versions():
            self._catalog.require_external(self.name)
            self.adopt()
        version = self.newest()
        if version.row_rule in (None, rule):
            return version
        self.overwrite(self.read())
        return self.newest()

    def _publish(
        self, staging_path: str, relative_path: str, schema: StructType
    ) -> None:
        """Move a staged version, part or patch to its final path and update the catalog."""
        self._files.publish(staging_path, f"{self.folder}/{relative_path}")
        self._register(self.newest(), schema)

    def _register(self, version: Version, schema: StructType) -> None:
        if self.exists():
            schema = merge_schemas(self.read().schema, schema)
        if version.is_plain:
            self._catalog.point(self.name, version.folder, schema)
        else:
            query = version.query(*self._query_terms(version, schema))
            self._catalog.point_at_query(self.name, query)

    def _query_terms(
        self, version: Version, schema: StructType
    ) -> tuple[str, Callable]:
        """Return the select list and path-to-table resolver used to build a version's queries."""

        def resolve_table(path: str) -> str:
            revision = 0 if path == version.origin else version.next_number
            return self._catalog.folder_table(self.name, path, schema, revision)

        return ", ".join(map(quoted, schema.names)), resolve_table

    def _widened(self, df: DataFrame) -> DataFrame:
        if not self.exists():
            return df
        schema = merge_schemas(self.read().schema, df.schema)
        return df if is_same_type(schema, df.schema) else conform_to_schema(df, schema)

    def _staging_folder(self) -> str:
        return (
            self._files.temporary_folder(f"{self.lake.root}/_staging", self.name)
            + "/rows"
        )


def _reads_all_files(df: DataFrame, path: str) -> bool:
    return count_input_files(df) == count_input_files(
        read_folder(df.sparkSession, path, df.schema)
    )


def _next_sequence_number(names: list[str]) -> int:
    return int(re.search(r"\d+", names[-1]).group()) + 1 if names else 1
