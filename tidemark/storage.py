"""Utilities for Hadoop-compatible file systems and shared scratch space."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from functools import cache, partial

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import is_local

# A function that persists a DataFrame for reuse, such as ``materialize``.
Materializer = Callable[[DataFrame], DataFrame]

# Writer options for files that are read too few times to justify dictionary encoding.
TEMP_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


class FileSystem:
    """A minimal wrapper around the Hadoop file system that contains ``path``.

    It never overwrites files, and only deletes paths created by the same instance.
    """

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._path(path).getFileSystem(sc._jsc.hadoopConfiguration())
        self._created: set[str] = set()

    def is_local(self) -> bool:
        return self._store.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._store.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._store.getContentSummary(self._path(path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        statuses = self._store.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def make_folder(self, path: str) -> None:
        """Create a directory if it does not exist."""
        if not self.exists(path):
            self._store.mkdirs(self._path(path))
            self._created.add(path)

    def create(self, path: str, write: Callable[[str], None]) -> None:
        """Create ``path`` atomically: call ``write`` on a hidden staging path, then rename it."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        self._created.add(staging_path)
        try:
            write(staging_path)
            self.rename(staging_path, path)
            self._created.add(path)
        finally:
            self.discard(staging_path)

    def create_text(self, path: str, text: str) -> None:
        def write(staging_path: str) -> None:
            stream = self._store.create(self._path(staging_path), False)
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()

        self.create(path, write)

    def read_text(self, path: str) -> str:
        stream = self._store.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def set_time(self, path: str, seconds: int) -> None:
        """Set a file's modification time, in seconds since the epoch."""
        self._store.setTimes(self._path(path), seconds * 1000, -1)

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._store.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def discard(self, path: str, part: str = "") -> None:
        """Delete ``path``, or its subpath ``part``, only if this instance created ``path``."""
        if path in self._created:
            self._store.delete(self._path(f"{path}/{part}" if part else path), True)
            self._created.remove(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch data that this thread's operators wrote inside the block.

    Results may be read lazily from that data, so write or collect them inside the block. Scratch
    data created outside any scope is deleted when the process exits.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a ``temporary_folder`` that is deleted when the current ``scratch_scope`` exits."""
    return (_SCOPE.get() or _process_scope()).enter_context(
        temporary_folder(spark, label)
    )


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder below ``spark.checkpoint.dir``, which all executors share, for one block."""
    folder = _make_unique_path(spark, label)
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    try:
        yield folder
    finally:
        fs.discard(folder)


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), folder: str | None = None
) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to shared scratch space or to ``folder``.

    The copy survives executor loss, and later reads benefit from column pruning.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'rows')}/{uuid.uuid4().hex}"
    rows.write.options(**TEMP_WRITE_OPTIONS).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a ``materialize`` function whose files are deleted when the block exits."""
    with temporary_folder(spark, "tables") as folder:
        yield partial(materialize, folder=folder)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame as a placeholder for a table that has not been written yet."""
    fields = StructType.fromDDL(schema).fields
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(1).limit(0).select(*columns)


def _make_unique_path(spark: SparkSession, label: str) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _local_scratch_root()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@cache
def _local_scratch_root() -> str:
    root = tempfile.mkdtemp(prefix="tidemark-")
    _process_scope().callback(shutil.rmtree, root, ignore_errors=True)
    return root


@cache
def _process_scope() -> ExitStack:
    scope = ExitStack()
    # The JVM may already have shut down at exit, leaving the file system unreachable.
    scope.enter_context(suppress(Py4JError, OSError))
    atexit.register(scope.close)
    return scope
