"""Manage table registrations in one Spark catalog database, without copying or deleting data.

A name is registered as an external table while it maps to exactly the files in one folder, and as
a view once it no longer does. Views read from external backing tables in a second database,
``<database>__folders``. Registrations are updated atomically.
"""

import atexit
import json
import re
from contextlib import suppress
from hashlib import sha256
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coldlake.files import FileSystemClient
from coldlake.functions.text import quoted
from coldlake.operators.schemas import is_same_type


class Catalog:
    """A database of Parquet tables, created at ``location`` if it does not exist."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = _validate_name(database)
        self._location = location
        self._behind_views = f"{database.lower()}__folders"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION :at", {"at": location}
        )

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{_validate_name(name)}`"

    def names(self) -> list[str]:
        return self._names_in(self.database)

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def location(self, name: str) -> str | None:
        """Return the table's location, or None if the name is not registered as a table."""
        return self._details(name).get("location")

    def is_parquet(self, name: str) -> bool:
        return self._details(name).get("provider", "").lower() == "parquet"

    def is_managed(self, name: str) -> bool:
        """Check whether the table is managed, meaning that dropping it would delete its files."""
        return self._details(name).get("type") == "MANAGED"

    def is_partitioned(self, name: str) -> bool:
        return bool(self._details(name).get("partition_columns"))

    def register(
        self, name: str, folder: str, schema: StructType | None = None
    ) -> bool:
        """Register a folder as an external table, or return False if the name already exists.

        If no schema is given, it is inferred from the folder, including partition columns.
        """
        if self.has(name):
            return False
        self._create_table(self.qualified(name), folder, schema)
        return True

    def point(self, name: str, folder: str, schema: StructType) -> None:
        """Point a table at the current files in a folder, evolving its schema if needed."""
        if self.register(name, folder, schema):
            return
        table = self.qualified(name)
        details = self._details(name)
        current_schema = self.read(name).schema
        types_changed = not is_same_type(current_schema, schema[: len(current_schema)])
        if types_changed and self.is_parquet(name):
            # A Hive metastore allows type changes only on views, so first convert the table to a
            # view with its current schema.
            current_backing_table = self.folder_table(
                name, details["location"], current_schema
            )
            self.point_at_query(name, f"SELECT * FROM {current_backing_table}")
        if types_changed or not _is_plain_parquet(details):
            # ALTER TABLE cannot change the nested fields or the layout of a Parquet table.
            backing_table = self.folder_table(name, folder, schema)
            self.point_at_query(name, f"SELECT * FROM {backing_table}")
            self.spark.catalog.refreshTable(backing_table)
            return
        if new_columns := schema[len(current_schema) :]:
            self.spark.sql(
                f"ALTER TABLE {table} ADD COLUMNS ({new_columns.toNullable().toDDL()})"
            )
        if details["location"] != folder:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION :at", {"at": folder})
        self.spark.catalog.refreshTable(table)

    def folder_table(
        self, name: str, folder: str, schema: StructType, revision: int = 0
    ) -> str:
        """Get or create a view's external backing table over a folder, and return its name.

        Each ``revision`` gets its own table, so no session reads a new view with a stale file
        listing.
        """
        digest = sha256(
            f"{folder} {revision} {schema.simpleString()}".encode()
        ).hexdigest()[:16]
        table = f"`{self._behind_views}`.`{_validate_name(name).lower()}__{digest}`"
        if not self.spark.catalog.tableExists(table):
            create_sql = (
                f"CREATE DATABASE IF NOT EXISTS `{self._behind_views}` LOCATION :at"
            )
            self.spark.sql(create_sql, {"at": f"{self._location}__folders"})
            self._create_table(table, folder, schema)
        return table

    def point_at_query(self, name: str, query: str) -> None:
        """Define ``name`` as a view, using a query over its ``folder_table`` backing tables."""
        details = self._details(name)
        previous_query = details.get("view_text", "")
        if previous_query == query:
            return
        if details and not previous_query:
            self._turn_into_view(name, query)
        else:
            command = "ALTER" if previous_query else "CREATE"
            self.spark.sql(f"{command} VIEW {self.qualified(name)} AS {query}")
        self.spark.catalog.refreshTable(self.qualified(name))
        # Readers may still be using the previous view, so keep its tables until the next update.
        self._drop_folder_tables(name, unless_in=query + previous_query)

    def unregister(self, name: str) -> bool:
        """Drop a table or view without deleting its files, and return whether it existed."""
        if not self.has(name):
            return False
        self.require_external(name)
        if self._details(name)["type"] == "VIEW":
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")
            self._drop_folder_tables(name)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        return True

    def require_external(self, name: str) -> None:
        """Raise ``ValueError`` if the table is managed."""
        if self.is_managed(name):
            raise ValueError(f"{self.database}.{name} is not an external table")

    def _create_table(self, table: str, folder: str, schema: StructType | None) -> None:
        schema = schema or read_folder(self.spark, folder).schema
        partition_cols = [
            name
            for name in partition_columns(self.spark, folder)
            if name in schema.names
        ]
        if not partition_cols:
            create_table = self.spark.catalog.createTable
            create_table(table, folder, "parquet", schema, recursiveFileLookup="true")
            return
        self.spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(map(quoted, partition_cols))}) LOCATION :at",
            {"at": folder},
        )
        self.spark.catalog.recoverPartitions(table)

    def _turn_into_view(self, name: str, query: str) -> None:
        """Replace a table's metastore entry with a view, keeping its files even if it is managed.

        SQL would require a DROP and a CREATE, leaving the table briefly missing for readers. The
        metastore can swap an entry atomically, so a staging view is created and copied over it.
        """
        staging_view = f"{name.lower()}__draft"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{self._behind_views}`.`{staging_view}` AS {query}"
        )
        metastore = _metastore(self.spark)
        view = metastore.getTable(self._behind_views, staging_view)
        identifier = metastore.getTable(
            self.database.lower(), name.lower()
        ).identifier()
        other_fields = map(view.productElement, range(1, view.productArity()))
        try:
            metastore.alterTable(view.copy(identifier, *other_fields))
        except AnalysisException:
            # Hive rejects the swap for partitioned tables. If the job fails between the drop and
            # the create, reopening the table restores its registration.
            self.unregister(name)
            self.spark.sql(f"CREATE VIEW {self.qualified(name)} AS {query}")
        self.spark.sql(f"DROP VIEW `{self._behind_views}`.`{staging_view}`")

    def _drop_folder_tables(self, name: str, unless_in: str = "") -> None:
        backing_table_pattern = re.compile(rf"{name.lower()}__[0-9a-f]{{16}}")
        if self.spark.catalog.databaseExists(self._behind_views):
            for table in filter(
                backing_table_pattern.fullmatch, self._names_in(self._behind_views)
            ):
                if table not in unless_in:
                    self.spark.sql(
                        f"DROP TABLE IF EXISTS `{self._behind_views}`.`{table}`"
                    )

    def _names_in(self, database: str) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN `{database}`").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def _details(self, name: str) -> dict:
        if not self.has(name):
            return {}
        details_df = self.spark.sql(f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON")
        return json.loads(details_df.first()[0])


def scratch_database_name(spark: SparkSession, prefix: str) -> str:
    """Generate a unique name for a temporary database that is dropped on application exit."""
    name = f"{prefix}_{uuid4().hex}"
    metastore = _metastore(spark)

    @atexit.register
    def drop_databases() -> None:
        # The metastore remains available after the session stops, unless the JVM has also exited.
        with suppress(Py4JError, ConnectionError):
            for database in (name, f"{name}__folders"):
                metastore.dropDatabase(database, True, True)

    return name


def read_folder(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read all Parquet files under a folder, including Hive-style partition columns."""
    reader = (
        spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    )
    return reader.parquet(
        folder, recursiveFileLookup=not partition_columns(spark, folder)
    )


def partition_columns(spark: SparkSession, folder: str) -> list[str]:
    """Discover partition column names from ``name=value`` subfolders, outermost first."""
    fs, names = FileSystemClient(spark), []
    while (folder := fs.last_match(f"{folder}/*=*")) and not fs.is_file(folder):
        names.append(folder.rpartition("/")[2].partition("=")[0])
    return names


def _metastore(spark: SparkSession):
    return spark._jsparkSession.sharedState().externalCatalog()


def _is_plain_parquet(details: dict) -> bool:
    """Check whether a table matches what ``Catalog.register`` creates for unpartitioned data."""
    options = details.get("storage_properties", {})
    return (
        details.get("provider") == "parquet"
        and options.get("recursiveFileLookup") == "true"
    )


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"{name!r} is no catalog name; use letters, digits and underscores"
        )
    return name
