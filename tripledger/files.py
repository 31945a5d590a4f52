"""File utilities that work on any file system Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrap the Hadoop FileSystem for ``location``, so paths and credentials resolve as they do in Spark."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_folders: list[str] = []

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``directory`` that match the glob ``pattern``, relative to ``directory``."""
        if not (statuses := self._fs.globStatus(self._path(f"{directory}/{pattern}"))):
            return []
        # Fetch all paths from the JVM as one string to avoid several Py4J calls per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, creating parent directories. Fails if the file already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, or move it into ``target`` if that is an existing directory."""
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def own_folder(self, prefix: str) -> str:
        """Register and return a unique path starting with ``prefix``. Only registered directories can be removed."""
        self._own_folders.append(prefix + uuid.uuid4().hex)
        return self._own_folders[-1]

    def remove_last_own_folder(self) -> None:
        self._fs.delete(self._path(self._own_folders.pop()), True)

    def remove_own_folders(self, keep_last: int = 0) -> None:
        while len(self._own_folders) > keep_last:
            self._fs.delete(self._path(self._own_folders.pop(0)), True)

    def remove_own_folders_at_exit(self) -> None:
        for directory in self._own_folders:
            self._fs.deleteOnExit(self._path(directory))
