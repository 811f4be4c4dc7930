"""Small-file I/O and directory listings on any file system Spark is configured for."""

import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


class SharedPath:
    """A path accessed through the Hadoop FileSystem API, supporting any URI Spark can write to."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri
        self._spark = spark
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def full_uri(self) -> str:
        """Return the fully qualified URI, as required by other file system clients."""
        uri = self._files.makeQualified(self._path).toUri()
        return (
            f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"
        )

    def holds(self, full_uri: str) -> bool:
        """Return whether a fully qualified URI is this directory or a path under it."""
        return f"{full_uri}/".startswith(
            f"{self._files.makeQualified(self._path).toString().rstrip('/')}/"
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of directory entries matching a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str | bytes) -> None:
        """Create the file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def take_content_of(self, source: "SharedPath") -> None:
        """Rename ``source`` to this path on the same file system, overwriting any existing file."""
        sc = self._spark.sparkContext
        hadoop = sc._jvm.org.apache.hadoop.fs
        options = sc._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileUtil.rename(self._files, source._path, self._path, options)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
