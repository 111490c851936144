"""File and folder operations on any Hadoop file system. Only Spark tasks access table data."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystemClient:
    """Thin wrapper around the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as the catalog reports it."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def last_match(self, glob: str) -> str | None:
        """Return the last path in sorted order that matches a glob, or None if nothing matches."""
        fs, hadoop_path = self._resolve(glob)
        matches = fs.globStatus(hadoop_path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def bytes_in(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names_in(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def touch(self, path: str) -> None:
        """Create an empty file."""
        fs, hadoop_path = self._resolve(path)
        fs.createNewFile(hadoop_path)

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Atomically write a small file. The path must not already exist."""
        temp_path = f"{path}-{uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(text.encode())
        self.publish(temp_path, path)

    def publish(self, staging_path: str, destination: str) -> None:
        """Rename a staged file or folder to its destination, which must not already exist."""
        fs, target = self._resolve(destination)
        if fs.exists(target):
            raise FileExistsError(
                f"{destination} exists; is another job writing this table?"
            )
        fs.mkdirs(target.getParent())
        if not fs.rename(self._hadoop_path(staging_path), target):
            raise OSError(f"could not rename {staging_path} to {destination}")

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted recursively when Spark exits."""
        fs, folder = self._resolve(f"{parent}/{prefix}-{uuid4().hex}")
        fs.mkdirs(folder)
        fs.deleteOnExit(folder)
        return fs.makeQualified(folder).toString()

    @contextmanager
    def disposable_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a uniquely named folder that is deleted recursively when the context exits."""
        temp_path = self.temporary_folder(parent, prefix)
        try:
            yield temp_path
        finally:
            fs, folder = self._resolve(temp_path)
            fs.delete(folder, True)
            fs.cancelDeleteOnExit(folder)

    def _resolve(self, path: str):
        hadoop_path = self._hadoop_path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
