"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


class StoragePath:
    """A Hadoop path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._storage.makeQualified(self._path).toUri().toASCIIString()

    def subfolders_holding(self, file_name: str) -> list[str]:
        """Return the names of the immediate subdirectories that contain `file_name`."""
        statuses = (
            self._storage.globStatus(self._new_path(self._path, f"*/{file_name}")) or []
        )
        return [status.getPath().getParent().getName() for status in statuses]

    def create(self) -> None:
        """Create this directory if it does not exist."""
        self._storage.mkdirs(self._path)

    def move_to(self, target: str) -> None:
        """Move this directory to `target`, which must not already exist."""
        destination = self._new_path(target)
        self._storage.mkdirs(destination.getParent())
        if not self._storage.rename(self._path, destination):
            raise OSError(f"Could not move {self.uri()} to {target}")

    def change_endings(self, old_suffix: str, new_suffix: str) -> int:
        """Replace `old_suffix` on this directory's non-empty files; return the number renamed."""
        statuses = (
            self._storage.globStatus(self._new_path(self._path, f"*{old_suffix}")) or []
        )
        paths = [status.getPath() for status in statuses if status.getLen()]
        for path in paths:
            destination = self._new_path(
                self._path, path.getName().removesuffix(old_suffix) + new_suffix
            )
            if not self._storage.rename(path, destination):
                raise OSError(f"Could not rename {path.toString()}")
        return len(paths)

    def create_temporary(self) -> None:
        """Create a new directory at this path that is deleted when the application exits."""
        if self._storage.exists(self._path):
            raise FileExistsError(self.uri())
        self.create()
        self._storage.deleteOnExit(self._path)

    def release_temporary(self) -> None:
        """Delete this directory now if it was created by `create_temporary`; otherwise a no-op."""
        if self._storage.cancelDeleteOnExit(self._path):
            self._storage.delete(self._path, True)
