"""The relational source interface and the change window used for incremental loads."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChangeWindow:
    """A filter for recently modified rows with an id above ``after_id``.

    The window starts at midnight ``days_back`` days before ``run_date`` and has no upper bound.
    Rows with a null modification time are excluded.
    """

    run_date: date
    days_back: int = 4
    after_id: int = 0
    id_column: str = "id"
    modified_column: str = "modified_datetime"

    def numeric_id(self) -> Column:
        return F.col(self.id_column).try_cast("bigint")

    def is_after_id(self) -> Column:
        return self.numeric_id() > self.after_id

    def is_recent(self) -> Column:
        # A string cutoff is coerced to the column's type, which allows predicate pushdown.
        cutoff = f"{self.run_date - timedelta(days=self.days_back)}T00:00:00Z"
        return F.col(self.modified_column) >= cutoff

    def holds_row(self) -> Column:
        return self.is_after_id() & self.is_recent()

    def rows_of(self, df: DataFrame) -> DataFrame:
        return df.filter(self.holds_row())


class Source(Protocol):
    """Read interface for one schema of a relational database."""

    schema: str

    def tables(self) -> DataFrame:
        """Return one row per table in the schema, with its ``name``."""

    def read(self, name: str, window: ChangeWindow | None = None) -> DataFrame | None:
        """Read a typed table, optionally filtered to a window. Return None if it is unavailable."""
