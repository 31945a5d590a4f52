"""An audit log of a job's appends to the raw table, kept consistent with that table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripledger.sources.warehouse import Warehouse


class LoadLog:
    """Coordinates commits to the raw table and a job's log table.

    The log's new files are recorded in the raw table's commit metadata. If a job stops between the two commits,
    the pending log commit is replayed when the log is next opened.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType) -> None:
        self._name = name
        self.table = warehouse.table(name)
        self.table.create(schema)
        self.raw = warehouse.raw()
        self._follow_raw()

    def load(
        self,
        trips: DataFrame,
        build_log: Callable[[DataFrame], DataFrame],
        metadata: dict | None = None,
    ) -> None:
        """Append ``trips`` to the raw table and overwrite the log with ``build_log`` applied to the written rows."""
        appended_parts = self.raw.prepare(trips)
        log_parts = self.table.prepare(build_log(self.raw.read(appended_parts)))
        log_commit = {
            "version": self.table.version + 1,
            "parts": log_parts,
            "notes": metadata or {},
        }
        self.raw.commit(self.raw.parts + appended_parts, {self._name: log_commit})
        self._follow_raw()

    def _follow_raw(self) -> None:
        log_commit = self.raw.notes.get(self._name)
        if log_commit and log_commit["version"] > self.table.version:
            self.table.commit(log_commit["parts"], log_commit["notes"])
