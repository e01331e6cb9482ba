"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from hashlib import sha256
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. The folder does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._as_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._as_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)
        self.uri: str = self._root.toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def names(self) -> list[str]:
        """List the names of the files and folders directly under this folder."""
        if not self._files.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._root)
        ]

    def has(self, name: str) -> bool:
        return self._files.exists(self._as_path(self / name))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._files.getContentSummary(self._root).getLength()

    def stamps(self) -> dict[str, tuple[int, int]]:
        """Return the size and modification time of each direct child, keyed by name."""
        statuses = self._files.listStatus(self._root)
        return {
            status.getPath().getName(): (status.getLen(), status.getModificationTime())
            for status in statuses
        }

    def touch(self, name: str) -> None:
        """Create an empty file if it does not already exist."""
        self._files.createNewFile(self._as_path(self / name))

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 text file. Fails if the file already exists."""
        with closing(self._files.create(self._as_path(self / name), False)) as stream:
            stream.write(text.encode("utf-8"))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        with closing(self._files.open(self._as_path(self / name))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def data_files(self, name: str) -> dict[str, int]:
        """Return the size of the file ``name``, or of each data file in the folder ``name``, keyed by full path."""
        statuses = self._files.globStatus(
            self._as_path(f"{self / name}/[^_.]*")
        ) or self._files.listStatus(self._as_path(self / name))
        return {status.getPath().toString(): status.getLen() for status in statuses}

    def first_bytes(self, file_path: str, max_bytes: int) -> bytes:
        """Read the first ``max_bytes`` of a file from :meth:`data_files`, decompressing based on its extension."""
        path = self._as_path(file_path)
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._files.getConf())
        codec = codec_factory.getCodec(path)
        with closing(self._files.open(path)) as stream:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    max_bytes
                )
            )


class OwnedFolder(Folder):
    """A uniquely named folder created by this run under ``parent``. Only these folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/marketmill-{uuid4().hex}")
        self._files.mkdirs(self._root)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        self._files.delete(self._root, True)


def input_digest(df: DataFrame) -> str:
    """Return a deterministic hash of the paths, sizes and modification times of the input files of ``df``.

    A DataFrame with no input files cannot be fingerprinted, so it gets a random digest on every call.
    """
    files = sorted(unquote(uri).rsplit("/", 1) for uri in df.inputFiles())
    stats_by_folder = {
        folder: Folder(df.sparkSession, folder).stamps()
        for folder in {folder for folder, _ in files}
    }
    file_metadata = [
        (folder, name, stats_by_folder[folder].get(name)) for folder, name in files
    ]
    return sha256(repr(file_metadata or uuid4()).encode()).hexdigest()[:32]
