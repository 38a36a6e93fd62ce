"""Basic file operations on any file system that Spark supports."""

import uuid

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Names are resolved relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._new_path(self.path).getFileSystem(self._conf)
        if is_instance_of(self._gateway, self._system, self._hadoop.ChecksumFileSystem):
            # Bypass checksums: a file and its checksum file cannot be replaced atomically.
            self._system = self._system.getRawFileSystem()

    def _resolve(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def create(self) -> None:
        self._system.mkdirs(self._resolve(""))

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """List a subfolder's entries in sorted order, excluding those Spark treats as hidden."""
        statuses = (
            self._system.listStatus(self._resolve(name)) if self.exists(name) else []
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write or overwrite a small file via a temp file, so partial writes are never visible."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._resolve(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. A file overwrites any existing file at the destination."""
        source = self._resolve(name)
        target = self._resolve(new_name)
        if not self._system.rename(source, target):
            # HDFS only supports rename with overwrite through the FileContext API.
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._system.getUri(), self._conf
            )
            context.rename(source, target, options)

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        return OwnFolder(self, prefix)


class OwnFolder:
    """A uniquely named subfolder. This is the only kind of path the library ever deletes."""

    def __init__(self, parent: Folder, prefix: str):
        self._parent = parent
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.path}/{self.name}"

    def remove(self) -> None:
        self._parent._system.delete(self._parent._resolve(self.name), True)
