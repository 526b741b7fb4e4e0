"""File utilities for any file system that Spark is configured to use."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(location).toString()

    @property
    def depth(self) -> int:
        """The number of segments in the directory's path."""
        return self._hadoop_path(self.path).depth()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self / name))

    def is_folder(self, name: str) -> bool:
        return self._fs.isDirectory(self._hadoop_path(self / name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match the glob pattern."""
        entries = self._fs.globStatus(self._hadoop_path(self / pattern)) or ()
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if the path already exists."""
        with self.draft_of(name) as temp_path:
            stream = self._fs.create(self._hadoop_path(temp_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def draft_of(self, name: str) -> Iterator[str]:
        """Yield a hidden temporary path for a file or directory, and rename it to ``name`` on success."""
        temp_path = self / f".draft-{uuid.uuid4().hex}"
        yield temp_path
        if self.has(name) or not self._fs.rename(
            self._hadoop_path(temp_path), self._hadoop_path(self / name)
        ):
            raise FileExistsError(self / name)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield a unique subdirectory path, and delete it recursively on exit."""
        path = self / f"temporary-{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            self._fs.delete(self._hadoop_path(path), True)


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return one row per data file under the paths: path, modificationTime, length and content (read only if used)."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, derived from its input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def file_count(df: DataFrame) -> int:
    """Count the DataFrame's input files without fetching their paths from the JVM."""
    return len(df._jdf.inputFiles())


def list_input_paths(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file listed for the DataFrame, including empty files, which scans omit."""
    jvm = spark._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("path")
