"""The storage layout of a table version, and the SQL that reads it.

Most versions consist only of *parts*. Two mechanisms avoid rewriting a large table for a small
change. An *origin* is an external directory whose rows precede the first part. A *patch* is a
directory whose rows replace earlier ones at read time, according to the rule in its name::

    _patches/000004-files-33554432     replaces earlier files smaller than this many bytes
    _patches/000005-days-hour_start    overwrites the UTC days present in the patch
    _patches/000006-keys-id            upserts rows by key

Day and key patches (row patches) always come last, and all use the same rule.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from coldlake.files import FileSystemClient

ORIGIN, PATCHES = "_origin", "_patches"
FILES, DAYS, KEYS = "files", "days", "keys"
DAY_PARTITION_COLUMN = "epoch_day"

# Both start with the sequence number of a row's part or patch. Filtering on them prunes files.
_RELATIVE_PATH_EXPR = "substring_index(_metadata.file_path, '/', -2)"
_DAY_PARTITION_PATH_EXPR = (
    "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 2)"
)


class PatchRule(NamedTuple):
    """What a patch replaces: its kind, plus a size threshold or dash-separated column names."""

    kind: str
    by: str


class FileSelection(NamedTuple):
    """The files under a directory that match a predicate on their ``_metadata``."""

    folder: str
    condition: str = "true"


@dataclass(frozen=True)
class Version:
    """The contents of a version directory. Parts and patches are numbered in a single sequence."""

    folder: str
    origin: str | None
    parts: list[str]
    patches: dict[int, PatchRule]
    newest_days: dict[int, str]

    @classmethod
    def at(cls, fs: FileSystemClient, path: str) -> "Version":
        names = fs.names_in(path)
        patches, latest_partitions = {}, {}
        for name in fs.names_in(f"{path}/{PATCHES}") if PATCHES in names else []:
            seq, kind, by = name.split("-", 2)
            patches[int(seq)] = PatchRule(kind, by)
            for partition in (
                fs.names_in(f"{path}/{PATCHES}/{name}") if kind == DAYS else []
            ):
                if partition.startswith(DAY_PARTITION_COLUMN):
                    latest_partitions[int(partition.partition("=")[2])] = (
                        f"{name}/{partition}"
                    )
        origin = fs.read_text(f"{path}/{ORIGIN}") if ORIGIN in names else None
        parts = [name for name in names if re.match(r"\d+-", name)]
        return cls(path, origin, parts, patches, latest_partitions)

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    @property
    def is_plain(self) -> bool:
        return not (self.origin or self.patches)

    @property
    def next_number(self) -> int:
        return 1 + max([int(self.parts[-1].partition("-")[0]), *self.patches])

    @property
    def row_rule(self) -> PatchRule | None:
        """The rule shared by this version's day or key patches, or None if it has none."""
        return next(
            (rule for rule in self.patches.values() if rule.kind != FILES), None
        )

    def base_files(self) -> list[FileSelection]:
        """Select the files holding the base rows, before day or key patches are applied."""
        thresholds = {
            seq: int(rule.by)
            for seq, rule in self.patches.items()
            if rule.kind == FILES
        }
        conditions, max_threshold = ["true"], 0
        for seq, threshold in reversed(thresholds.items()):
            if threshold > max_threshold:
                conditions.append(
                    f"(_metadata.file_size >= {threshold} OR {_RELATIVE_PATH_EXPR} > '{seq:06d}')"
                )
                max_threshold = threshold
        is_active = " AND ".join(conditions)
        selections = [FileSelection(self.folder, is_active)]
        if self.origin:
            selections.append(
                FileSelection(self.origin, f"_metadata.file_size >= {max_threshold}")
            )
        if thresholds:
            is_known_patch = f"{_RELATIVE_PATH_EXPR} < '{max(thresholds) + 1:06d}'"
            selections.append(
                FileSelection(
                    f"{self.folder}/{PATCHES}", f"{is_active} AND {is_known_patch}"
                )
            )
        return selections

    def patch_files(self) -> list[FileSelection]:
        """Select the active files of the day or key patches."""
        if not self.row_rule:
            return []
        if self.row_rule.kind == DAYS:
            condition = f"{_DAY_PARTITION_PATH_EXPR} IN ({', '.join(map(repr, self.newest_days.values()))})"
        else:
            first_seq = min(
                seq for seq, rule in self.patches.items() if rule.kind == KEYS
            )
            condition = f"{_RELATIVE_PATH_EXPR} BETWEEN '{first_seq:06d}' AND '{self.next_number:06d}'"
        return [FileSelection(f"{self.folder}/{PATCHES}", condition)]

    def base_query(self, select_list: str, resolve_table: Callable[[str], str]) -> str:
        """Build SQL that reads ``base_files``. ``resolve_table`` maps a path to a table name."""
        return " UNION ALL ".join(
            f"SELECT {select_list} FROM {resolve_table(path)} WHERE {condition}"
            for path, condition in self.base_files()
        )

    def patch_query(self, select_list: str, resolve_table: Callable[[str], str]) -> str:
        """Build SQL that selects the latest rows for each patched day or key."""
        ((path, condition),) = self.patch_files()
        source_sql = f"FROM {resolve_table(path)} WHERE {condition}"
        if self.row_rule.kind == DAYS:
            return f"SELECT {select_list} {source_sql}"
        keys = self.row_rule.by.replace("-", "`, `")
        latest_expr = f"max_by(struct({select_list}), {_RELATIVE_PATH_EXPR}) AS newest"
        return f"SELECT newest.* FROM (SELECT {latest_expr} {source_sql} GROUP BY `{keys}`)"

    def query(self, select_list: str, resolve_table: Callable[[str], str]) -> str:
        """Build the merge-on-read SQL that applies the patches to the base rows."""
        base_sql = self.base_query(select_list, resolve_table)
        if not self.row_rule:
            return base_sql
        (kind, by), patch_sql = self.row_rule, self.patch_query(
            select_list, resolve_table
        )
        if kind == DAYS:
            is_unpatched = (
                f"{epoch_day(by)} NOT IN ({', '.join(map(str, self.newest_days))})"
            )
            return (
                f"SELECT * FROM ({base_sql}) WHERE {is_unpatched} UNION ALL {patch_sql}"
            )
        join_condition = " AND ".join(
            f"held.`{key}` <=> changed.`{key}`" for key in by.split("-")
        )
        return (
            "SELECT inline(array(coalesce(changed, held))) "
            f"FROM (SELECT struct(*) AS held FROM ({base_sql})) "
            f"FULL JOIN (SELECT struct(*) AS changed FROM ({patch_sql})) ON {join_condition}"
        )


def epoch_day(column: str) -> str:
    """Build SQL that converts a timestamp to UTC days since the Unix epoch. Null maps to day 0."""
    return f"coalesce(floor(unix_seconds(`{column}`) / 86400), 0)"
