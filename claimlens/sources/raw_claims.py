"""The lasting claims_raw table and its ledger of deliveries.

Every row belongs to a delivery: the extract as a whole, one CSV file, or one
late batch. The commit that adds a load's rows also names its deliveries, so
the ledger can neither miss rows nor promise them: a load that stopped before
its commit left nothing, and one that got there is never repeated. The table's
files carry two columns that the table itself does not show, source and
delivery, which tell the rows of one load apart.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.schema import RAW_NAMES, RAW_SCHEMA
from claimlens.sources.tables import TableStore

log = logging.getLogger("claimlens")

TABLE = "claims_raw"
_ORIGIN = T.StructType([T.StructField("source", T.StringType()), T.StructField("delivery", T.StringType())])


class RawClaims:
    """Loads deliveries into a store's claims_raw table, each exactly once."""

    def __init__(self, store: TableStore):
        self.store = store

    def deliveries(self, source: str | None = None) -> list[tuple[str, str]]:
        """(source, delivery) of everything loaded so far, or of one source."""
        parts = self.store.parts(TABLE)
        return [(p["source"], d) for p in parts if source in (None, p["source"]) for d in p.get("deliveries", [])]

    def rows(self, source: str) -> DataFrame:
        """The raw claim rows of one source."""
        return self.store.read(TABLE, source, RAW_SCHEMA)

    def with_origin(self) -> DataFrame:
        """All raw claim rows with the source and delivery they came from."""
        return self.store.read(TABLE, columns=T.StructType([*RAW_SCHEMA, *_ORIGIN]))

    def _load(self, rows: DataFrame, source: str, deliveries: list[str], **commit) -> None:
        counted = Observation("load")
        rows = rows.select(*RAW_NAMES, F.lit(source).alias("source"), "delivery")
        rows = rows.observe(counted, F.count(F.lit(1)).alias("rows"))
        self.store.add(rows, TABLE, source, RAW_SCHEMA, {"deliveries": deliveries}, **commit)
        log.info("loaded %d rows of %d deliveries of %s into %s", counted.get["rows"], len(deliveries), source, TABLE)

    def load_whole(self, read: Callable[[], DataFrame], source: str, version: str, again: bool = False) -> DataFrame:
        """Load a source that is one delivery; a new ``version`` of it takes the place of its earlier rows.

        With ``again``, the same version is loaded anew as well.
        """
        loaded = [p["version"] for p in self.store.parts(TABLE) if p["source"] == source]
        if again or loaded != [version]:
            rows = read().withColumn("delivery", F.lit(source))
            self._load(rows, source, [source], version=version, replace=True)
        return self.rows(source)

    def load_new(self, rows: DataFrame, source: str, delivery: Column, names: DataFrame) -> DataFrame:
        """Load those deliveries of a source that the table doesn't hold yet.

        ``delivery`` tells each row's delivery, and ``names`` lists all
        deliveries in its only column, also those without rows.
        """
        held = {name for _, name in self.deliveries(source)}
        new = sorted({row[0] for row in names.distinct().toLocalIterator()} - held)
        if new:
            rows = rows.withColumn("delivery", delivery)
            if held:
                wanted = self.store.spark.createDataFrame([(name,) for name in new], "delivery string")
                rows = rows.join(F.broadcast(wanted), "delivery", "left_semi")
            self._load(rows, source, new)
        return self.rows(source)


def delivery_accounts(rows: DataFrame, deliveries: list[tuple[str, str]]) -> DataFrame:
    """What each delivery brought: rows, distinct claims, claims that no earlier delivery holds, and the sum of payments.

    ``rows`` are raw claims with source and delivery; ``deliveries`` lists all
    of them in order of receipt. Rows are summed up per delivery and claim
    before anything is counted, so a large delivery is spread over all tasks.
    """
    numbered = [(i, *delivery) for i, delivery in enumerate(deliveries)]
    order = rows.sparkSession.createDataFrame(numbered, "number int, source string, delivery string")
    claims = rows.groupBy("source", "delivery", "clm_id").agg(
        F.count("*").alias("rows"), F.sum("line_nch_pmt_amt_1").cast("decimal(28,2)").alias("payment")
    )
    # A shuffle by delivery would send all claims of the largest to a single task.
    claims = claims.join(F.broadcast(order), ["source", "delivery"])
    known = F.col("clm_id").isNotNull()
    first = claims.where(known).groupBy("clm_id").agg(F.min("number").alias("number"))
    first = first.groupBy("number").agg(F.count("*").alias("new_claims"))
    totals = claims.groupBy("number").agg(
        F.sum("rows").alias("rows"), F.count("clm_id").alias("claims"), F.sum("payment").cast("decimal(28,2)").alias("payment_total")
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    found = order.join(totals, "number", "left").join(first, "number", "left")
    return found.select("source", "delivery", count("rows"), count("claims"), count("new_claims"), "payment_total")
