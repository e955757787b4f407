"""Atomic table replacement: a run that fails at any point leaves the last committed tables intact.

New tables are written to a staging folder. Once all are complete, they are *swapped* in:

1. The planned renames are logged in a new folder, ``_switch-RUN``.
2. Each old table is moved into that folder, and its replacement is moved into place.
3. That folder is renamed to ``_replaced/RUN``. This single rename commits the swap.

Until the commit, the old tables remain current and readers locate them through the rename log. A
run that crashes mid-swap therefore needs no cleanup: the next run that replaces any of its tables
rolls it back first. Replaced tables are never deleted, and can be restored until the storage's own
retention policy expires them.

Folder renames must be atomic, and only one run at a time may replace a given table.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from carelake.sources import files

log = logging.getLogger(__name__)

Result = TypeVar("Result")

REPLACED_FOLDER = "_replaced"

_STAGING, _SWITCH = "_staging-", "_switch-"
_RENAME_LOG_FILE = "_renames.json"


@dataclass(frozen=True)
class TableSwap:
    """The renames by which a run replaces the ``old`` tables of a folder with its ``new`` ones."""

    spark: SparkSession
    root: str
    run: str
    old: Sequence[str]
    new: Sequence[str]

    @property
    def folder(self) -> str:
        """The folder that holds the rename log and the old tables while the swap is pending."""
        return f"{self.root}/{_SWITCH}{self.run}"

    @property
    def names(self) -> list[str]:
        """The names of all tables affected by the swap."""
        return list(dict.fromkeys([*self.new, *self.old]))

    def displaced(self) -> list[str]:
        """Return the tables whose canonical path may no longer reflect their pre-swap state."""
        return [
            name
            for name in self.names
            if name not in self.old or files.exists(self.spark, f"{self.folder}/{name}")
        ]

    def carry_out(self) -> None:
        """Log the renames, apply them, and commit. Attempt a rollback on error."""
        temp_folder = f"{self._staging}/{_SWITCH}{self.run}"
        try:
            files.write_json(
                self.spark,
                f"{temp_folder}/{_RENAME_LOG_FILE}",
                {"old": self.old, "new": self.new},
            )
            files.move(self.spark, temp_folder, self.folder)
            for name in self.names:
                if name in self.old:
                    self._move(name, self.root, self.folder)
                if name in self.new:
                    self._move(name, self._staging, self.root)
            files.move(
                self.spark, self.folder, self._archive if self.old else temp_folder
            )
        except BaseException:
            self._give_up()
            raise
        files.remove(self.spark, self._staging)

    def abandon(self) -> None:
        """Roll back the swap of an interrupted run and archive its leftover files."""
        self._undo()
        files.move(self.spark, self.folder, self._archive)
        if files.exists(self.spark, self._staging):
            files.move(self.spark, self._staging, f"{self._archive}/_unpublished")

    @property
    def _staging(self) -> str:
        return f"{self.root}/{_STAGING}{self.run}"

    @property
    def _archive(self) -> str:
        return f"{self.root}/{REPLACED_FOLDER}/{self.run}"

    def _move(self, name: str, source: str, target: str) -> None:
        files.move(self.spark, f"{source}/{name}", f"{target}/{name}")

    def _undo(self) -> None:
        """Restore the old tables. Safe to retry if interrupted at any point."""
        for name in self.displaced():
            if files.exists(self.spark, f"{self.root}/{name}"):
                self._move(name, self.root, self._staging)
            if name in self.old:
                self._move(name, self.folder, self.root)

    def _give_up(self) -> None:
        try:
            if files.exists(self.spark, self.folder):
                self._undo()
                files.remove(self.spark, self.folder)
            files.remove(self.spark, self._staging)
        except Exception as error:
            log.warning(
                "Cannot undo %s now (%s); the old tables still count",
                self.folder,
                error,
            )


def _find_pending_swaps(spark: SparkSession, root: str) -> Iterator[TableSwap]:
    for folder in files.find_folders_with_marker(
        spark, root, _RENAME_LOG_FILE, prefix=_SWITCH
    ):
        path = f"{root}/{folder}/{_RENAME_LOG_FILE}"
        try:
            rename_log = files.read_json(spark, path)
        except Py4JJavaError:
            if files.exists(spark, path):
                raise
            continue
        if rename_log is not None:
            yield TableSwap(spark, root, folder.removeprefix(_SWITCH), **rename_log)


def recover(
    spark: SparkSession, root: str, names: Collection[str] | None = None
) -> list[str]:
    """Roll back pending swaps that affect ``names`` (default: all) and return their table names."""
    restored = []
    for swap in _find_pending_swaps(spark, root):
        if names is None or not set(names).isdisjoint(swap.names):
            log.warning("Undoing the unfinished switch of %s in %s", swap.names, root)
            swap.abandon()
            restored += swap.names
    return restored


class TableLocations(NamedTuple):
    """A snapshot of the table locations under a folder. It changes with every step of a swap."""

    root: str
    switches: int
    displaced: dict[str, str]

    def of(self, name: str) -> str:
        """Return the table's path, without checking that the table exists."""
        return f"{self.displaced.get(name, self.root)}/{name}"


def resolve_table_locations(spark: SparkSession, root: str) -> TableLocations:
    """Locate the last committed tables, even if a swap is in progress or was interrupted."""
    pending_swaps = _find_pending_swaps(spark, root)
    displaced = {
        name: swap.folder for swap in pending_swaps for name in swap.displaced()
    }
    return TableLocations(
        root, files.count_entries(spark, f"{root}/{REPLACED_FOLDER}"), displaced
    )


def undisturbed(
    spark: SparkSession, root: str, read: Callable[[TableLocations], Result]
) -> Result:
    """Return the result of ``read``, retrying whenever a concurrent swap moves the tables."""
    after = resolve_table_locations(spark, root)
    while True:
        before = after
        try:
            result = read(before)
        except Exception:
            if (after := resolve_table_locations(spark, root)) == before:
                raise
        else:
            if (after := resolve_table_locations(spark, root)) == before:
                return result


def move_to_replaced(spark: SparkSession, root: str, name: str) -> None:
    """Archive ``root/name`` under ``_replaced``, if it exists, so that the name can be reused."""
    if files.exists(spark, f"{root}/{name}"):
        files.move(
            spark,
            f"{root}/{name}",
            f"{root}/{REPLACED_FOLDER}/{uuid.uuid4().hex}/{name}",
        )


@contextmanager
def replacement(
    spark: SparkSession, root: str, depth: int = 1, superseded: Iterable[str] = ()
) -> Iterator[str]:
    """Yield a staging folder whose tables replace those of the same name in ``root`` on success.

    Tables are nested ``depth`` folders deep. Tables listed in ``superseded`` are archived even if
    the block writes no replacement for them.
    """
    run_id = uuid.uuid4().hex
    staging_folder = f"{root}/{_STAGING}{run_id}"
    files.make_folder(spark, staging_folder)
    try:
        yield staging_folder
        staged_names = files.find_folders_with_marker(
            spark, staging_folder, files.SUCCESS_MARKER, depth
        )
        names = list(dict.fromkeys([*staged_names, *superseded]))
        recover(spark, root, names)
        existing_names = [
            name for name in names if files.exists(spark, f"{root}/{name}")
        ]
    except BaseException:
        files.remove(spark, staging_folder)
        raise
    TableSwap(spark, root, run_id, existing_names, staged_names).carry_out()
