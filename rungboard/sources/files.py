"""File utilities built on the Hadoop FileSystem that Spark uses for each path."""

import re
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the path with its special characters URI-encoded."""
    return _resolve(spark, path)[1].toUri().toString()


def escape_glob(spark: SparkSession, path: str) -> str:
    """Escape glob characters so that a reader matches exactly this file or folder."""
    folder, slash, name = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path).rpartition("/")
    if is_file(spark, path):
        # A streaming source accepts a single file only as a glob pattern.
        name = "{" + name.replace(",", r"\,") + "}"
    return folder + slash + name


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return sorted(match.getPath().toString() for match in matches)


def walk(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Yield the path and size of every file at or below a path, including hidden and empty ones."""
    file_system, root = _resolve(spark, path)
    folders = [root]
    while folders:
        for status in file_system.listStatus(folders.pop()):
            if status.isDirectory():
                folders.append(status.getPath())
            else:
                yield status.getPath().toString(), status.getLen()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a newly written file to its final path, which must not already exist."""
    file_system, target = _resolve(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _resolve(spark, path)[1], target
    ):
        raise FileExistsError(new_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file using `create_file_atomically`."""
    create_file_atomically(spark, path, text.encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, raising `FileExistsError` if it already exists."""
    file_system, target = _resolve(spark, path)
    temp_path = target.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(temp_path, target):
        file_system.delete(temp_path, False)
        raise FileExistsError(path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder on the default file system that is deleted when Spark exits."""
    folder = ManagedFolder(
        spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
    )
    file_system, hadoop_path = _resolve(spark, folder.path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder.path


class ManagedFolder:
    """A new, uniquely named folder. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = f"{parent}/scratch-{uuid4().hex}"

    def remove(self) -> None:
        file_system, hadoop_path = _resolve(self._spark, self.path)
        file_system.delete(hadoop_path, True)
