"""Stage tables with atomic replace and append.

Spark's own Parquet overwrite deletes before it writes, so a stop in between
leaves a reader with a partial or empty table. Here each write goes to a new
data folder first; the table only changes when a small manifest naming its
folders is committed with a file-system rename. A reader therefore sees the
previous complete contents or the new complete contents, never a mix, and a
write stopped half way leaves the table as it was. Paths go through Hadoop's
FileSystem API, so the same code runs on local disk, HDFS or object stores.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimlens.session import small_functions

# Stored tables up to this size are sent whole to every task that looks something up in them.
LOOKUP_BYTES = 64 << 20


def lookup(df: DataFrame) -> DataFrame:
    """``df`` to be joined without a shuffle of the other side, if it is small enough by the size of its stored files.

    Tables of claim numbers or providers outgrow Spark's own limit long before
    they are a burden, and a shuffle moves all columns of every claim.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df.hint("broadcast") if size <= LOOKUP_BYTES else df


class FileSystem:
    """Thin access to Hadoop's FileSystem for small control files."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def is_file(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isFile())

    def write_text(self, path: str, text: str) -> None:
        """Write a small file so that it appears complete or not at all."""
        p, fs = self._path(path)
        tmp = self._jvm.org.apache.hadoop.fs.Path(p.getParent(), f"._tmp-{uuid.uuid4().hex}")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, p):
            fs.delete(tmp, False)
            raise FileExistsError(path)

    def read_text(self, path: str) -> str:
        p, fs = self._path(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def list_names(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def mkdirs(self, path: str) -> None:
        p, fs = self._path(path)
        fs.mkdirs(p)


def digest(*parts: object) -> str:
    """A short name for the given values."""
    return hashlib.sha1(json.dumps([str(p) for p in parts]).encode()).hexdigest()[:16]


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short key for input files: their paths, sizes and modification times."""
    fs = FileSystem(spark)
    parts = []
    for path in paths:
        p, hfs = fs._path(path)
        if hfs.exists(p):
            for status in hfs.listStatus(p):
                parts.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
        else:
            parts.append((path, -1, -1))
    return digest(*sorted(parts))


class TableStore:
    """Named Parquet tables under one root folder, replaced or appended atomically.

    Rows can be written under the name of their ``source`` (a delivery, or the
    inputs a table was built from). It is committed together with the rows, so
    a restarted job sees what has been done by looking at the table itself.
    One job at a time may write a table; any number may read it. Replaced data
    folders stay for readers that still use them; ``replaced`` lists them.

    With ``rebuild``, every derived table is built anew once, even if it is stored.
    """

    def __init__(self, spark: SparkSession, root: str, rebuild: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rebuild = rebuild
        self._built: set[str] = set()
        self.fs = FileSystem(spark)

    def _manifests(self, name: str) -> str:
        return f"{self.root}/{name}/_manifests"

    def _current(self, name: str) -> tuple[int, dict] | None:
        numbers = [
            int(n.split(".")[0])
            for n in self.fs.list_names(self._manifests(name))
            if n.endswith(".json") and not n.startswith(".")
        ]
        if not numbers:
            return None
        latest = max(numbers)
        return latest, json.loads(self.fs.read_text(f"{self._manifests(name)}/{latest}.json"))

    def parts(self, name: str) -> list[dict]:
        """What was committed with the table's rows: a folder and its source for each write, and notes of the writer."""
        current = self._current(name)
        return current[1]["parts"] if current else []

    def exists(self, name: str) -> bool:
        return self._current(name) is not None

    def sources(self, name: str) -> list[str]:
        """The sources of the table's rows, in the order they were added."""
        return [part["source"] for part in self.parts(name) if part["source"] is not None]

    def commit(self, name: str, parts: list[dict], schema: StructType) -> None:
        """Make these parts, each made by :meth:`write_part`, the contents of the table."""
        self._commit(name, parts, schema.json())

    def _commit(self, name: str, parts: list[dict], schema_json: str) -> None:
        current = self._current(name)
        self.fs.mkdirs(self._manifests(name))
        body = json.dumps({"parts": parts, "schema": schema_json, "committed": time.time()})
        self.fs.write_text(f"{self._manifests(name)}/{current[0] + 1 if current else 1}.json", body)

    def _write_part(self, df: DataFrame, name: str, source: str | None) -> dict:
        folder = f"{self.root}/{name}/data-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        with small_functions(df.sparkSession):
            df.write.mode("errorifexists").option("compression", "zstd").parquet(folder)
        return {"folder": folder, "source": source}

    def write_part(self, df: DataFrame, name: str, source: str, bucket: str) -> dict:
        """Write rows in one folder for each value of a column; they only count once they are committed."""
        folder = f"{self.root}/{name}/data-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").partitionBy(bucket).parquet(folder)
        buckets = sorted(n for n in self.fs.list_names(folder) if n.startswith(f"{bucket}="))
        return {"folder": folder, "source": source, "buckets": buckets}

    def overwrite(self, df: DataFrame, name: str, source: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df``; returns the committed table."""
        self.overwrite_all({name: df}, source)
        return self.read(name)

    def overwrite_all(self, tables: dict[str, DataFrame], source: str | None = None) -> None:
        """Replace several tables: all are written first, then committed one right after the other."""
        parts = {name: self._write_part(df, name, source) for name, df in tables.items()}
        for name, df in tables.items():
            self._commit(name, [parts[name]], df.schema.json())

    def append(self, df: DataFrame, name: str, source: str | None = None) -> DataFrame:
        """Add ``df``'s rows to the table, unless it already has rows of ``source``.

        Returns the rows of that source, or the whole table without one.
        """
        if source is None or source not in self.sources(name):
            part = self._write_part(df, name, source)
            self._commit(name, [*self.parts(name), part], df.schema.json())
        return self.read(name, source)

    def add(
        self, df: DataFrame, name: str, source: str, columns: StructType, notes: dict, version: str | None = None, replace: bool = False
    ) -> None:
        """Add rows with ``notes`` about them in one commit; with ``replace``, they take the place of the source's earlier rows.

        ``columns`` are those that the table shows. ``df`` may hold more, which a reader has to ask for.
        """
        part = self._write_part(df, name, source) | notes | {"version": version}
        kept = [p for p in self.parts(name) if not (replace and p["source"] == source)]
        self._commit(name, [*kept, part], columns.json())

    def derive(self, name: str, source: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table as built from ``source``: read if it is stored, else built and replaced."""
        outdated = self.rebuild and name not in self._built
        if outdated or self.sources(name) != [source]:
            self.overwrite(build(), name, source)
            self._built.add(name)
        return self.read(name)

    def publish(self, staged: str, name: str, columns: StructType | None = None) -> DataFrame:
        """Make the rows of the table ``staged``, or these columns of them, the contents of ``name``, in one commit and without a copy."""
        _, manifest = self._current(staged)
        if self.parts(name) != manifest["parts"]:
            self._commit(name, manifest["parts"], columns.json() if columns else manifest["schema"])
        return self.read(name)

    def read(self, name: str, source: str | None = None, columns: StructType | None = None) -> DataFrame:
        """The table's rows, or those of one source; with ``columns``, these instead of the table's own, and no rows if there is no table."""
        current = self._current(name)
        if current is None and not columns:
            raise FileNotFoundError(f"table {name} has no committed contents under {self.root}")
        schema = columns or StructType.fromJson(json.loads(current[1]["schema"]))
        return self._open([part for part in self.parts(name) if source is None or part["source"] == source], schema)

    def _open(self, parts: list[dict], schema: StructType) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[part["folder"] for part in parts])

    def keep_set(self, name: str, tables: dict[str, str | None], source: str | None = None) -> None:
        """Name the present contents of several tables in one commit, so that readers see them together.

        ``tables`` maps each name to the source whose rows are meant, or to None for all rows.
        """
        self.fs.mkdirs(self._manifests(name))
        held = {table: self._current(table)[1] for table in tables}
        for table, rows in tables.items():
            held[table]["parts"] = [p for p in held[table]["parts"] if rows in (None, p["source"])]
        current = self._current(name)
        body = json.dumps({"tables": held, "source": source, "committed": time.time()})
        self.fs.write_text(f"{self._manifests(name)}/{current[0] + 1 if current else 1}.json", body)

    def read_set(self, name: str, source: str | None = None) -> dict[str, DataFrame] | None:
        """The tables of a set as they were when it was last kept, or None if that was not from ``source``."""
        current = self._current(name)
        if current is None or current[1]["source"] != source:
            return None
        tables = current[1]["tables"].items()
        return {table: self._open(held["parts"], StructType.fromJson(json.loads(held["schema"]))) for table, held in tables}

    def replaced(self, name: str) -> list[str]:
        """Data folders of the table that its current contents no longer use, oldest first."""
        used = {part["folder"].rsplit("/", 1)[1] for part in self.parts(name)}
        found = (n for n in self.fs.list_names(f"{self.root}/{name}") if n.startswith("data-") and n not in used)
        return [f"{self.root}/{name}/{n}" for n in sorted(found)]

    def mark(self, name: str, payload: dict) -> None:
        """Record a durable marker (e.g. a delivery applied)."""
        self.fs.mkdirs(f"{self.root}/_markers")
        path = f"{self.root}/_markers/{name}.json"
        if not self.fs.exists(path):
            self.fs.write_text(path, json.dumps(payload))

    def marker(self, name: str) -> dict | None:
        path = f"{self.root}/_markers/{name}.json"
        if not self.fs.exists(path):
            return None
        return json.loads(self.fs.read_text(path))


def create_tables(store: TableStore, layouts: dict) -> None:
    """Declare each named table with its schema (no rows) unless it already has contents."""
    for name, schema in layouts.items():
        if not store.exists(name):
            store.overwrite(store.spark.createDataFrame([], schema), name)
