"""Versioned Parquet tables with atomic commits.

Spark's append and overwrite modes leave partial output if a job fails during commit. Here each change is
written to a new directory, and a small versioned manifest then lists the active directories.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripledger.files import HadoopFileSystem
from tripledger.session import create_local_dataframe

DATA_FOLDER, ARCHIVE_FOLDER = "data/", "archive/"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed after this one read the table. The change was not applied; retry the job."""


class MissingTableError(LookupError):
    """The table was never created, or has been dropped."""


class Table:
    """A table snapshot, opened at the latest version by default and advanced only by this instance's commits.

    Commits use optimistic concurrency control: each creates the next version and fails if it already exists.
    This serializes writes, keeps pre-write checks valid, and leaves no stale lock after a crash.

    Attributes:
        version: The snapshot version, 0 before the first commit.
        schema: The table schema, or None if the table doesn't exist.
        parts: The active directories, relative to ``path``, and the absolute paths of any attached data.
        notes: Metadata that jobs commit along with the data, such as input offsets.
    """

    def __init__(
        self, spark: SparkSession, path: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark, path)
        self.version = self._latest_version() if version is None else version
        manifest = self._manifest(self.version) if self.version else {}
        self.schema = (
            StructType.fromJson(manifest["schema"]) if manifest.get("schema") else None
        )
        self.parts: list[str] = manifest.get("parts", [])
        self.notes: dict = manifest.get("notes", {})

    @property
    def exists(self) -> bool:
        return self.schema is not None

    @staticmethod
    def is_attached(part: str) -> bool:
        return not part.startswith((DATA_FOLDER, ARCHIVE_FOLDER))

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read this snapshot, or only the given parts. Later commits don't affect the result."""
        if not self.exists:
            raise MissingTableError(f"There is no table at {self.path}")
        parts = self.parts if parts is None else parts
        paths = [
            part if self.is_attached(part) else f"{self.path}/{part}" for part in parts
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists:
            self._publish(schema, [], {})

    def attach(self, path: str) -> None:
        """Register external Parquet data without copying it. Its files are never modified or deleted."""
        schema = self._schema_after_adding(self.spark.read.parquet(path))
        part = HadoopFileSystem(self.spark, path).absolute(path)
        if part not in self.parts:
            self._publish(schema, [*self.parts, part], self.notes)

    def append(self, df: DataFrame) -> list[str]:
        """Append ``df`` and return the newly written parts."""
        return self.swap([], df)

    def swap(self, parts: Collection[str], df: DataFrame) -> list[str]:
        """Replace the given parts with ``df`` and return the newly written parts."""
        schema = self._schema_after_adding(df)
        new_parts = self._write(df)
        if new_parts or parts or not self.exists:
            self._publish(
                schema, sorted(set(self.parts) - set(parts)) + new_parts, self.notes
            )
        return new_parts

    def replace(
        self,
        df: DataFrame,
        metadata: dict | None = None,
        kept_copies: int | None = None,
    ) -> None:
        """Overwrite the table's data and schema with ``df``, and its notes with ``metadata``.

        If ``kept_copies`` is set, retain files for only that many of the latest snapshots written by this instance.
        """
        self._publish(df.schema.toNullable(), self._write(df), metadata or {})
        if kept_copies:
            self._files.remove_own_folders(keep_last=kept_copies)

    def prepare(self, df: DataFrame) -> list[str]:
        """Stage ``df`` as parts that are invisible to readers until passed to ``commit``."""
        self._schema_after_adding(df)
        return self._write(df)

    def commit(self, parts: list[str], metadata: dict) -> None:
        """Commit ``parts`` as the table's full contents, and merge ``metadata`` into its notes."""
        self._publish(self.schema, parts, self.notes | metadata)

    def drop(self) -> None:
        """Drop the table if it exists. Only files written by this instance are deleted."""
        if self.exists:
            self._publish(None, [], {})
        self._files.remove_own_folders()

    def unused_folders(self) -> list[str]:
        """List data directories this version doesn't reference, left by older versions or uncommitted writes."""
        active_folders = {"/".join(part.split("/")[:2]) for part in self.parts}
        folders = [
            folder
            for prefix in (DATA_FOLDER, ARCHIVE_FOLDER)
            for folder in self._files.find(self.path, f"{prefix}*")
        ]
        return [
            f"{self.path}/{folder}"
            for folder in folders
            if folder not in active_folders
        ]

    def _schema_after_adding(self, df: DataFrame) -> StructType:
        if self.exists and df.schema.simpleString() != self.schema.simpleString():
            raise ValueError(
                f"{self.path} holds {self.schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return self.schema or df.schema.toNullable()

    def _write(self, df: DataFrame, prefix: str = DATA_FOLDER) -> list[str]:
        folder = self._files.own_folder(f"{self.path}/{prefix}").removeprefix(
            f"{self.path}/"
        )
        parts = self._write_parts(df, folder)
        if not parts:
            self._files.remove_last_own_folder()
        return parts

    def _write_parts(self, df: DataFrame, folder: str) -> list[str]:
        df.write.parquet(f"{self.path}/{folder}")
        return [folder]

    def _version_folder(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, and streams create many."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._version_folder(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 4
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _manifest(self, version: int) -> dict:
        return json.loads(
            self._files.read_text(f"{self._version_folder(version)}/manifest.json")
        )

    def _publish(
        self, schema: StructType | None, parts: list[str], metadata: dict
    ) -> None:
        writer_id = uuid.uuid4().hex
        version = self.version + 1
        manifest = {
            "writer": writer_id,
            "schema": schema and schema.jsonValue(),
            "parts": parts,
            "notes": metadata,
        }
        temp_folder = f"{self.path}/versions/draft-{writer_id}"
        self._files.write_text(
            f"{temp_folder}/manifest.json", json.dumps(manifest, indent=1)
        )
        # A directory rename never overwrites: if the version already exists, the temp directory is moved inside it.
        self._files.move(temp_folder, self._version_folder(version))
        if self._manifest(version)["writer"] != writer_id:
            raise ConcurrentWriteError(
                f"Another run wrote version {version} of {self.path}"
            )
        self.version, self.schema, self.parts, self.notes = (
            version,
            schema,
            parts,
            metadata,
        )
