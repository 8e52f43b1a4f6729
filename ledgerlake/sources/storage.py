"""File system utilities and scratch space on storage shared by all executors."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_temp_folder: ContextVar[WorkFolder | None] = ContextVar("short_lived", default=None)
_COPY_BUFFER_BYTES = 1 << 20


class Folder:
    """A folder on any file system that Spark can read, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def _names(self) -> Iterator[str]:
        fs, hadoop_path = self._locate()
        if fs.exists(hadoop_path):
            yield from (
                status.getPath().getName() for status in fs.listStatus(hadoop_path)
            )

    def absolute(self) -> Folder:
        """Return this folder with a fully qualified path, including the scheme."""
        fs, hadoop_path = self._locate()
        return Folder(self.spark, fs.makeQualified(hadoop_path).toString())

    def create(self) -> Folder:
        """Create the folder and any missing parents."""
        fs, hadoop_path = self._locate()
        fs.mkdirs(hadoop_path)
        return self

    def exists(self) -> bool:
        """Return whether the folder exists."""
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it is missing."""
        return sorted(self._names())

    def has_data(self) -> bool:
        """Return whether the folder has entries, ignoring hidden ones (``_`` or ``.`` prefix)."""
        return any(not name.startswith(("_", ".")) for name in self._names())

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` is a regular file in the folder."""
        fs, hadoop_path = (self / name)._locate()
        return fs.isFile(hadoop_path)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        with self._writing(name) as output_stream:
            output_stream.write(bytearray(text, "utf-8"))

    def concatenate(self, name: str, source: Folder, part_names: Iterable[str]) -> None:
        """Concatenate the given files from ``source`` into a new file, using a buffered copy."""
        copy_bytes = self.spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
        with self._writing(name) as output_stream:
            for part_name in part_names:
                fs, hadoop_path = (source / part_name)._locate()
                with closing(fs.open(hadoop_path)) as input_stream:
                    copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES, False)

    @contextmanager
    def _writing(self, name: str) -> Iterator:
        temp_name = f".{name}.{uuid.uuid4().hex}"
        fs, hadoop_path = (self / temp_name)._locate()
        with closing(fs.create(hadoop_path)) as output_stream:
            yield output_stream
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a newly written file in the folder to its final name."""
        fs, hadoop_path = (self / name)._locate()
        if not fs.rename(hadoop_path, (self / new_name)._locate()[1]):
            raise OSError(f"could not create {self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        fs, hadoop_path = (self / name)._locate()
        input_stream = fs.open(hadoop_path)
        try:
            return bytes(input_stream.readAllBytes()).decode("utf-8")
        finally:
            input_stream.close()


class WorkFolder(Folder):
    """A new, uniquely named working folder. The library never deletes any other kind of folder."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        self.name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        super().__init__(parent.spark, (parent / self.name).path)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame by writing it to the folder as Parquet and reading it back.

        This truncates the lineage in a way that survives executor loss and gives the optimizer
        accurate size statistics.
        """
        path = (self / uuid.uuid4().hex).path
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def remove(self, first: str | None = None) -> None:
        """Delete the folder recursively, starting with the file ``first`` if given."""
        for target in ([self / first] if first else []) + [self]:
            fs, hadoop_path = target._locate()
            fs.delete(hadoop_path, True)


class JsonStateStore:
    """A small versioned JSON document. Each save writes a new numbered file; reads use the last."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def read(self) -> dict | None:
        """Return the latest state, or None if nothing has been saved."""
        versions = self._saved()
        return json.loads(self.folder.read_text(versions[-1])) if versions else None

    def save(self, state: dict) -> None:
        """Atomically write the state as a new version."""
        next_version = max(map(int, self._saved()), default=-1) + 1
        self.folder.write_text(f"{next_version:09}", json.dumps(state))

    def _saved(self) -> list[str]:
        return [name for name in self.folder.names() if name.isdigit()]


def get_scratch_root(spark: SparkSession) -> Folder:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared scratch space so it can be reused without recomputation."""
    return (
        _temp_folder.get() or WorkFolder(get_scratch_root(rows.sparkSession), "rows")
    ).keep(rows)


def materialize_and_clean_up(
    folder: WorkFolder, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` in ``folder`` and delete its intermediate results."""
    with scratch_space(folder.spark) as scratch:
        token = _temp_folder.set(scratch)
        try:
            return folder.keep(build_fn())
        finally:
            _temp_folder.reset(token)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[WorkFolder]:
    """Yield a shared scratch folder for intermediate results and delete it on exit."""
    folder = WorkFolder(get_scratch_root(spark), "work")
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
