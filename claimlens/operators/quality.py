"""Audits of raw claims and the split into accepted and quarantined claims.

All of them start from :func:`row_versions`, the claim number and number of
copies of each distinct raw row. That one aggregation is combined map-side and
shuffles a digest of each row, so neither a repeated row nor a frequent
``clm_id`` (null included) lands on a single task, and the wide rows stay where
they are. Only the rows of repeated claim numbers are compared whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.conform import (
    date_state,
    is_missing,
    parse_yyyymmdd,
    to_money,
    to_whole,
)
from claimlens.schema import DATE_TEXT_COLUMNS, RAW_NAMES, RAW_TYPES
from claimlens.sources.tables import lookup


def row_versions(raw: DataFrame) -> DataFrame:
    """The clm_id of each distinct raw row (null equal to null) with ``copies``, its number of occurrences."""
    content = F.substring(F.unhex(F.sha2(F.to_json(F.struct(*RAW_NAMES)), 256)), 1, 16)
    rows = raw.select("clm_id", content.alias("content"))
    return rows.groupBy("clm_id", "content").agg(F.count(F.lit(1)).alias("copies")).drop("content")


def versions_of(raw: DataFrame, versions: DataFrame | None) -> DataFrame:
    """``versions`` when the caller already has :func:`row_versions` of ``raw``, else computed."""
    return versions if versions is not None else row_versions(raw)


def exact_duplicate_rows(raw: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Each raw row delivered more than once: its clm_id and number of copies."""
    return (
        versions_of(raw, versions).where(F.col("copies") > 1).select("clm_id", F.col("copies").cast("bigint"))
    )


def key_audit(raw: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """clm_id values a primary key would reject: null, or carried by more than one raw row."""
    per_key = versions_of(raw, versions).groupBy("clm_id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return per_key.where(F.col("clm_id").isNull() | (F.col("rows") > 1))


def key_versions(raw: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Per non-null clm_id: its number of different rows and of raw rows."""
    return (
        versions_of(raw, versions)
        .where(F.col("clm_id").isNotNull())
        .groupBy("clm_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("versions"),
            F.sum("copies").cast("bigint").alias("rows"),
        )
    )


def repeated_keys(raw: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """:func:`key_versions` of the clm_ids on more than one raw row: few beside all claims."""
    return key_versions(raw, versions).where(F.col("rows") > 1)


def quarantined_keys(raw: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """clm_ids whose rows disagree: all their rows are set aside."""
    return key_versions(raw, versions).where(F.col("versions") > 1)


def accepted_claims(raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One raw row per clm_id whose rows all agree; null keys and conflicting keys left out.

    ``repeated`` is :func:`repeated_keys` of ``raw`` when the caller has it. As a
    stored table its size is known, so while it is small it is broadcast and
    the claims are not shuffled.
    """
    repeated = repeated if repeated is not None else repeated_keys(raw)
    keyed = raw.where(F.col("clm_id").isNotNull()).select(*RAW_NAMES)
    single = keyed.join(lookup(repeated.select("clm_id")), "clm_id", "left_anti")
    alike = keyed.join(lookup(repeated.where("versions = 1").select("clm_id")), "clm_id", "left_semi").distinct()
    return single.unionByName(alike).select(*RAW_NAMES)


def quarantined_rows(raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The raw rows of conflicting keys, repeats kept; ``repeated`` as in :func:`accepted_claims`."""
    repeated = repeated if repeated is not None else repeated_keys(raw)
    return raw.join(lookup(repeated.where("versions > 1").select("clm_id")), "clm_id", "left_semi").select(*RAW_NAMES)


def raw_quality_report(stored: DataFrame) -> DataFrame:
    """Per stored column: rows, missing values, values that cannot be conformed, distinct texts.

    ``stored`` is the delivery as stored (text). Columns are matched to the raw
    layout by lower-cased name to decide how a value is conformed. The columns
    are unpivoted to (column, text, invalid) and counted per distinct text with
    map-side combining, so each column's distinct texts are counted without a
    distinct aggregate per column.
    """
    names = stored.columns
    parts = []
    for i, name in enumerate(names):
        c = F.col(f"`{name}`").cast(T.StringType())
        key = name.lower()
        dtype = RAW_TYPES.get(key)
        present = ~is_missing(c)
        if key in DATE_TEXT_COLUMNS:
            bad = present & (c != "0") & parse_yyyymmdd(c).isNull()
        elif isinstance(dtype, T.DecimalType):
            bad = present & to_money(c).isNull()
        elif isinstance(dtype, (T.IntegerType, T.LongType)):
            bad = present & to_whole(c, dtype).isNull()
        else:
            bad = F.lit(False)
        parts.append(F.struct(F.lit(i).alias("pos"), c.alias("text"), bad.alias("bad")))
    cells = stored.select(F.explode(F.array(*parts)).alias("cell")).select("cell.*")
    counted = cells.groupBy("pos", "text", "bad").agg(F.count(F.lit(1)).alias("n"))
    missing = is_missing(F.col("text"))
    per_column = counted.groupBy("pos").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(missing, F.col("n")).otherwise(0)).cast("bigint").alias("missing"),
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).cast("bigint").alias("invalid"),
        F.count(F.when(~missing, 1)).cast("bigint").alias("distinct_values"),
    )
    spark = stored.sparkSession
    labels = spark.createDataFrame(list(enumerate(names)), "pos int, column_name string")
    total = stored.select(F.count(F.lit(1)).cast("bigint").alias("all_rows"))
    return (
        labels.crossJoin(F.broadcast(total))
        .join(per_column, "pos", "left")
        .orderBy("pos")
        .select(
            "column_name",
            F.col("all_rows").alias("rows"),
            F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
            F.coalesce("invalid", F.lit(0)).cast("bigint").alias("invalid"),
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        )
    )


def date_anomalies(accepted: DataFrame) -> DataFrame:
    """One row counting missing, invalid and inconsistent dates among accepted claims."""
    frm, thru = F.col("clm_from_dt"), F.col("clm_thru_dt")
    birth, death = F.col("bene_birth_dt"), F.col("bene_death_dt")
    d_from, d_thru = parse_yyyymmdd(frm), parse_yyyymmdd(thru)
    d_birth, d_death = parse_yyyymmdd(birth), parse_yyyymmdd(death)

    def n(cond):
        return F.count(F.when(cond, 1)).cast("bigint")

    return accepted.agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        n(date_state(frm) == "missing").alias("missing_from"),
        n(date_state(frm) == "invalid").alias("invalid_from"),
        n(date_state(thru) == "missing").alias("missing_thru"),
        n(date_state(thru) == "invalid").alias("invalid_thru"),
        n(date_state(birth) == "invalid").alias("invalid_birth"),
        n(d_thru < d_from).alias("thru_before_from"),
        n(d_birth > d_from).alias("born_after_service"),
        n(d_death < d_from).alias("died_before_service"),
    )


BENEFICIARY_ATTRIBUTES = (
    "bene_birth_dt",
    "bene_death_dt",
    "bene_sex_ident_cd",
    "bene_race_cd",
    "sp_state_code",
    "bene_county_cd",
)


def beneficiary_conflicts(raw: DataFrame) -> DataFrame:
    """Beneficiaries whose repeated attributes take two or more distinct non-null values.

    Attributes are unpivoted and counted per (beneficiary, attribute, value)
    first, so a beneficiary with many rows is pre-aggregated before any
    per-beneficiary grouping.
    """
    bene = F.col("desynpuf_id")
    rows = raw.where(bene.isNotNull()).groupBy("desynpuf_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    pairs = ", ".join(f"'{a}', {a}" for a in BENEFICIARY_ATTRIBUTES)
    values = (
        raw.where(bene.isNotNull())
        .selectExpr("desynpuf_id", f"stack({len(BENEFICIARY_ATTRIBUTES)}, {pairs}) as (attribute, value)")
        .where(F.col("value").isNotNull())
        .groupBy("desynpuf_id", "attribute", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("desynpuf_id", "attribute")
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
        .where(F.col("distinct_values") >= 2)
    )
    return values.join(rows, "desynpuf_id").select("desynpuf_id", "attribute", "distinct_values", "rows")


def audit_keys(tables: dict[str, tuple[DataFrame, str, str | None]]) -> DataFrame:
    """Compare the keys of stored tables with those of the tables they were made from.

    ``tables`` maps each table's name to its rows, its key column (a whole
    number) and the name of its source, if it has one. Per table: rows, rows
    with a null key, keys on several rows, and keys that it lacks or has beyond
    its source. All keys are counted in one aggregation, each row tagged with
    its table, so tables are never joined with each other.
    """
    # A source is compared by the key of the table made from it.
    needed = {(name, key) for name, (_, key, _) in tables.items()}
    needed |= {(source, key) for _, key, source in tables.values() if source}
    tags = {entry: i for i, entry in enumerate(sorted(needed))}
    keys = [
        tables[name][0].select(F.lit(key).alias("kind"), F.col(key).cast("bigint").alias("key"), F.lit(tag).alias("tag"))
        for (name, key), tag in tags.items()
    ]
    held = [F.count_if(F.col("tag") == tag).alias(f"n{tag}") for tag in tags.values()]
    per_key = reduce(DataFrame.union, keys).groupBy("kind", "key").agg(*held)
    known, results = F.col("key").isNotNull(), []
    for name, (_, key, source) in tables.items():
        own = F.when(F.col("kind") == key, F.col(f"n{tags[name, key]}")).otherwise(0)
        there = F.when(F.col("kind") == key, F.col(f"n{tags[source, key]}")).otherwise(0) if source else own
        counts = {
            "rows": F.sum(own),
            "null_keys": F.sum(F.when(~known, own).otherwise(0)),
            "repeated_keys": F.count_if(known & (own > 1)),
            "missing_keys": F.count_if(known & (own == 0) & (there > 0)),
            "unexpected_keys": F.count_if(known & (own > 0) & (there == 0)),
        }
        columns = [F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in counts.items()]
        results.append(F.struct(F.lit(name).alias("table_name"), *columns))
    return per_key.agg(F.array(*results).alias("found")).select(F.inline("found"))
