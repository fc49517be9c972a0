"""Small-file I/O and directory listings on any file system Spark supports: local, HDFS or an object store."""

import copy
import io
import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaClass, is_instance_of
from pyspark.sql import SparkSession

_BUFFER_CHARACTERS = 1 << 20


class Location:
    """A Hadoop file system path. Use ``location / "name"`` for a child and ``str(location)`` to pass it to Spark."""

    def __init__(self, spark: SparkSession, path: object):
        self._jvm = spark._jvm
        self._text = str(path)
        self._path = self._hadoop("fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_local = self._system.getUri().getScheme() == "file"
        if is_instance_of(
            spark.sparkContext._gateway,
            self._system,
            self._hadoop("fs.LocalFileSystem"),
        ):
            # Use the raw file system to avoid writing checksum sidecar files.
            self._system = self._system.getRaw()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child._text = f"{self._text.rstrip('/')}/{name}"
        child._path = self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or the recursive size of this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def modified_ms(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as one string, '{folder/a,folder/b}', to keep the number of JVM calls constant.
        paths = self._hadoop("fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        parent_dir = str(paths[0]).rpartition("/")[0] if len(paths) else ""
        return f",{listing[1:-1]}".split(f",{parent_dir}/")[1:]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, chunks: Iterable[str]) -> None:
        """Write UTF-8 to a hidden temp file and move it into place, so an interruption leaves no partial file."""
        temp_file = self / f"../.{uuid.uuid4().hex}.draft"
        try:
            temp_file._write(chunks)
            temp_file._move_to(self)
        finally:
            temp_file.remove()

    def remove(self) -> None:
        """Recursively delete this file or directory. Use only on paths the caller created in this run."""
        self._system.delete(self._path, True)

    def _hadoop(self, name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.{name}")

    def _write(self, chunks: Iterable[str]) -> None:
        stream = self._system.create(self._path, False)
        try:
            buffer = io.StringIO()
            for chunk in chunks:
                buffer.write(chunk)
                if buffer.tell() >= _BUFFER_CHARACTERS:
                    stream.write(buffer.getvalue().encode("utf-8"))
                    buffer = io.StringIO()
            stream.write(buffer.getvalue().encode("utf-8"))
        finally:
            stream.close()

    def _move_to(self, target: "Location") -> None:
        fs = self._system
        if target.is_folder():
            raise IsADirectoryError(f"Can't write a file over the folder {target}")
        # Rename overwrites an existing file only on the local file system.
        if self._is_local or not target.exists():
            moved = fs.rename(self._path, target._path)
        else:
            copy_file = self._hadoop("fs.FileUtil").copy
            moved = copy_file(
                fs, self._path, fs, target._path, False, True, fs.getConf()
            )
        if not moved:
            raise OSError(f"Can't write {target}")
