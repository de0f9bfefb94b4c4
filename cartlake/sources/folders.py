"""Metadata file I/O and directory listings on any file system that Spark supports."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Read up to this many Parquet footers on the driver, which is faster than launching a Spark job.
MAX_DIRECT_FOOTERS = 32


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(self._settings)
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def _locate(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._locate(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._locate(pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        )

    def parquet_rows(self, name: str) -> int:
        """Count the rows in a subfolder's Parquet files from their footers. Return 0 if the subfolder is missing."""
        statuses = self._files.globStatus(self._locate(f"{name}/*.parquet")) or []
        if len(statuses) > MAX_DIRECT_FOOTERS:
            return self._spark.read.parquet(f"{self.path}/{name}").count()
        to_input_file = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromStatus
        open_reader = getattr(
            self._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        ).open
        options = (
            getattr(self._jvm, "org.apache.parquet.HadoopReadOptions")
            .builder(self._settings)
            .build()
        )
        row_count = 0
        for index in range(len(statuses)):
            with closing(
                open_reader(to_input_file(statuses[index], self._settings), options)
            ) as reader:
                row_count += reader.getRecordCount()
        return row_count

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._files.open(self._locate(name))) as stream:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically by renaming a temp file. Raise ``FileExistsError`` if it already exists."""
        parent, _, basename = f"./{name}".rpartition("/")
        temp_path = self._locate(f"{parent}/.{basename}.{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        target_path = self._locate(name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")


class Journal:
    """An append-only log of small JSON records in a subfolder, numbered consecutively from 0."""

    def __init__(self, folder: Folder, name: str):
        self._folder = folder
        self._name = name
        self._known = 0
        self.path = f"{folder.path}/{name}"

    def _file(self, sequence_no: int) -> str:
        return f"{self._name}/{sequence_no:010d}.json"

    def count(self) -> int:
        """Count the records using exponential search, since listing a long journal would be slow."""
        known_count, step = self._known, 1
        while step:
            if self._folder.exists(self._file(known_count + step - 1)):
                known_count, step = known_count + step, step * 2
            else:
                step //= 2
        self._known = known_count
        return known_count

    def read(self, sequence_no: int) -> str:
        """Return the text of the record with the given sequence number."""
        return self._folder.read_text(self._file(sequence_no))

    def add(self, sequence_no: int, text: str) -> None:
        """Append the next record. Raise ``FileExistsError`` if a concurrent writer has used its sequence number."""
        self._folder.create_text(self._file(sequence_no), text)
