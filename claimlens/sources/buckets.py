"""Tables filed by bucket, for jobs that add a little at a time and look up a little of what they hold.

Every write files its rows in one folder per bucket. A reader names the buckets
it wants and opens no others, however large the table has grown. Writes of
similar size are merged sixteen at a time, so a table has few folders and each
row is rewritten only as often as the number of writes has hexadecimal digits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.sources.tables import TableStore

MERGE_WIDTH = 16


class BucketedTable:
    """A table of a store whose rows are looked up by ``keys``.

    The number of buckets stays the same for the life of a table.
    """

    def __init__(self, store: TableStore, name: str, columns: str, keys: tuple[str, ...], buckets: int):
        self.store, self.name, self.keys, self.buckets = store, name, keys, buckets
        self.schema = T.StructType.fromDDL(columns)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias("bucket")

    def _write(self, rows: DataFrame, source: str, tier: int) -> dict:
        filed = rows.select(*self.schema.names, self._bucket()).hint("rebalance", "bucket")
        return self.store.write_part(filed, self.name, source, "bucket") | {"tier": tier}

    def _open(self, parts: list[dict], buckets: Iterable[int] | None = None) -> DataFrame:
        wanted = None if buckets is None else {f"bucket={b}" for b in buckets}
        folders = [
            f"{part['folder']}/{bucket}"
            for part in parts
            for bucket in part["buckets"]
            if wanted is None or bucket in wanted
        ]
        spark = self.store.spark
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def add(self, rows: DataFrame, source: str) -> DataFrame:
        """Add rows under the name of their source, unless they are there; returns them as stored."""
        parts = self.store.parts(self.name)
        if source not in [part["source"] for part in parts]:
            parts = [*self._merged(parts), self._write(rows, source, 0)]
            self.store.commit(self.name, parts, self.schema)
        return self._open([part for part in parts if part["source"] == source])

    def before(self, source: str, rows: DataFrame) -> DataFrame:
        """The buckets that ``rows`` fall into, without what ``source`` added."""
        wanted = [row.bucket for row in rows.select(self._bucket()).distinct().collect()]
        return self._open([part for part in self.store.parts(self.name) if part["source"] != source], wanted)

    def all_rows(self) -> DataFrame:
        return self._open(self.store.parts(self.name))

    def _merged(self, parts: list[dict]) -> list[dict]:
        last = parts[-MERGE_WIDTH:]
        while len(last) == MERGE_WIDTH and len({part["tier"] for part in last}) == 1:
            parts = [*parts[:-MERGE_WIDTH], self._write(self._open(last), last[-1]["source"], last[-1]["tier"] + 1)]
            last = parts[-MERGE_WIDTH:]
        return parts
