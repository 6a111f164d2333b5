"""Small-file I/O and renames on any Hadoop-compatible file system: local, HDFS or S3."""

import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

MAX_PARALLEL_MOVES = 32
DOCUMENTS_PER_HINT = 16


class ConflictError(RuntimeError):
    """Raised when a concurrent run has already written different content to the same path."""


class Folder:
    """A folder at a path or URI. File names are relative to it, and nothing is ever deleted."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._store = self._new_path(self.uri).getFileSystem(hadoop_conf)

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether a file or folder exists."""
        return self._store.exists(self._path(name))

    def create(self, name: str = "") -> None:
        """Create a folder if it does not exist."""
        self._store.mkdirs(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths matching a glob, sorted by path."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names`, if any, without fetching the others from the JVM."""
        statuses = self._matches(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def _matches(self, pattern: str):
        return self._store.globStatus(self._path(pattern)) or []

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`. Does nothing if the target exists, so retries are safe."""
        if self.exists(target):
            return
        if not (
            self._store.rename(self._path(source), self._path(target))
            or self.exists(target)
        ):
            raise OSError(f"could not move {source} to {target} in {self.uri}")

    def move_each(self, source: str, target: str) -> None:
        """Move data files in parallel into a possibly existing folder, including partitions."""
        self.create(target)

        def move_file(name: str) -> None:
            self.move(f"{source}/{name}", f"{target}/{name}")

        with ThreadPoolExecutor(MAX_PARALLEL_MOVES) as pool:
            list(pool.map(move_file, self.names(f"{source}/part-*")))
        for partition_dir in self.names(f"{source}/*=*"):
            self.move_each(f"{source}/{partition_dir}", f"{target}/{partition_dir}")

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._store.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file in place. Not atomic: an interrupted write may leave it corrupt."""
        stream = self._store.create(self._path(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_text_once(self, name: str, text: str) -> str:
        """Atomically create a small file if it does not exist, and return the stored content."""
        temp_name = f"{name.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        self.move(temp_name, name)
        return self.read_text(name)


class Journal:
    """An append-only log of versioned JSON documents.

    Each document is written once, so an interrupted write cannot corrupt an earlier one. A hint
    file periodically records a recent version so the latest can be found without listing files.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self._folder = Folder(spark, uri)

    def __len__(self) -> int:
        """Return the next version number, which exceeds the document count if any have expired."""
        version = self._hint()
        if version is None:
            last_file = self._folder.last_name("[0-9]*.json")
            return int(last_file.removesuffix(".json")) + 1 if last_file else 0
        while self._folder.exists(self._name(version)):
            version += 1
        return version

    def _hint(self) -> int | None:
        """Return the hinted version, or None if the hint is missing, corrupt or has expired."""
        try:
            version = (
                int(self._folder.read_text("_hint"))
                if self._folder.exists("_hint")
                else -1
            )
        except (ValueError, Py4JJavaError):
            return None
        return (
            version
            if version >= 0 and self._folder.exists(self._name(version))
            else None
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:012d}.json"

    def path(self, version: int) -> str:
        """Return the full path of a version's document."""
        return f"{self._folder.uri}/{self._name(version)}"

    def get(self, version: int) -> str | None:
        """Return the document for a version, or None if it does not exist."""
        name = self._name(version)
        return self._folder.read_text(name) if self._folder.exists(name) else None

    def latest(self) -> str | None:
        """Return the latest document, or None if the journal is empty."""
        return self.get(len(self) - 1)

    def offer(self, version: int, text: str) -> str:
        """Write a document unless the version exists, and return whichever document is stored."""
        stored = self._folder.write_text_once(self._name(version), text)
        if version and version % DOCUMENTS_PER_HINT == 0:
            self._folder.write_text("_hint", str(version))
        return stored

    def put(self, version: int, text: str) -> None:
        """Write a document idempotently; raise `ConflictError` if the stored content differs."""
        if self.offer(version, text) != text:
            raise ConflictError(f"another run has written {self.path(version)}")

    def append(self, text: str) -> int:
        """Append a document and return its version number."""
        version = len(self)
        self.put(version, text)
        return version
