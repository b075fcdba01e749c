"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory, using the same path syntax as `spark.read`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def url(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        """Return whether the path exists. Glob patterns are supported."""
        return bool(self._system.globStatus(self._handle))

    def names(self) -> list[str]:
        """Return the names of the files and directories matching this glob."""
        matches = self._system.globStatus(self._handle) or ()
        return [status.getPath().getName() for status in matches]

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._system.getContentSummary(self._handle).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, raising an error if it already exists."""
        parent_dir = self.path.rpartition("/")[0]
        temp_file = Location(self._spark, f"{parent_dir}/.draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to `target`, which must not exist."""
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise FileExistsError(f"{target.path} was created by another writer")


class ManagedFolder(Location):
    """A newly created, uniquely named directory. Only managed directories support deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._handle)
        self._system.delete(self._handle, True)


class TemporaryFolder(ManagedFolder):
    """A directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent, label)
        self._system.deleteOnExit(self._handle)
