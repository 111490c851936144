"""Positions for incremental reads of tables that are only appended to and compacted.

A position is a string derived from a row's folder that sorts in write order: ``v000002.000003`` is
just after part 3 of version 2, and ``v000002`` is the start of that version. Downstream jobs
checkpoint a position to distinguish processed rows from new ones.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldlake.lake.tables import Part, Table
from coldlake.lake.versions import Version

# Position of an externally registered table's existing rows once the table is adopted.
_AFTER_FIRST_PART = "v000001.000000"


def current_position(table: Table) -> str:
    """Return the position just after the table's latest write."""
    version = table.newest()
    if not version:
        return _AFTER_FIRST_PART
    part_number, _, _ = version.parts[-1].partition("-")
    return f"{version.name}.{part_number}"


def starting_position(table: Table, consumer: Table) -> str:
    """Return the start position of the version that was latest on the consumer's first call.

    Reading from there returns every row, even if older versions have been expired.
    """
    fs = table.lake.files
    marker_prefix = f"{consumer.folder}/_follows-{table.name}-"
    if not fs.last_match(f"{marker_prefix}*"):
        table.adopt()
        fs.touch(marker_prefix + table.versions()[-1])
    return fs.last_match(f"{marker_prefix}*").rpartition("-")[2]


def files_after(table: Table, position: str) -> str:
    """Return a glob covering each row after a position exactly once, regardless of compactions.

    The glob also matches earlier appends, which ``written_after`` filters out by path.
    """
    table.adopt()
    if position in table.versions():
        return f"{table.folder}/{{{position}/*-rewritten,v*/*-added*}}"
    return f"{table.folder}/v*/*-added*"


def external_folder_after(table: Table, position: str) -> str | None:
    """Return the external folder containing additional rows after a position, if any."""
    if position not in table.versions():
        return None
    return Version.at(table.lake.files, f"{table.folder}/{position}").origin


def written_after(position: str) -> Column:
    """Check whether a row read from a table's files was written after a position."""
    return F.translate(F.substring_index(_part_folder(), "-", 1), "/", ".") > position


def written_in(parts: Iterable[Part]) -> Column:
    """Check whether a row read from a table's files was written by one of the given appends."""
    return _part_folder().isin([part.folder for part in parts if part.rows])


def _part_folder() -> Column:
    return F.substring_index(F.substring_index("_metadata.file_path", "/", -3), "/", 2)
