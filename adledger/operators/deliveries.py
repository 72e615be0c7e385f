"""Vendors' daily metric files: validate lines and upsert them into the facts.

Every line is judged on its own text. Valid lines compete per placement-day:
the latest arrival wins, then the greater batch, then the greater line, so
the outcome does not depend on arrival order, and re-reading a file (or a
byte-identical copy of it) changes nothing. The winner is found with one
``max`` over a struct per placement-day, an aggregation Spark combines
map-side; a vendor or placement holding a large share of lines therefore
never gathers in one task. The merge into the stored facts is a full outer
join on (placement_id, stat_date); a stored fact keeps its metric_id and new
placement-days get the next keys above the stored maximum.

An optional *versions* table (one row per placement-day with the received_at,
batch_id and line_no of the line applied last) lets a continuous load apply
micro-batches in any split and order: a line older than the applied one is
skipped, and applying the same lines again is a no-op.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.functions.text import (
    NUMERAL_SIGNED,
    int_value,
    strict_date,
    trim_ascii,
    with_numeral,
)
from adledger.operators.keys import assign_keys
from adledger.schema import MEASURES, MONEY, PERFORMANCE_METRICS, conform
from adledger.session import stage

# Reasons a line is refused, in the order they are tested.
REASONS = ("missing_placement", "unknown_placement", "bad_date", "bad_measure", "bad_revenue")

VERSION = ("received_at", "batch_id", "line_no")
DAY = ["placement_id", "stat_date"]

# Digits with up to two decimals, below 10^10.
MONEY_TEXT = r"\A0*[0-9]{1,10}(\.[0-9]{1,2})?\z"


def typed_lines(lines: DataFrame) -> DataFrame:
    """Lines with typed values and ``local_reason``, the first row-local check failed.

    A measure is NULL when empty or blank, else ASCII digits up to 2^31 - 1, blanks around them
    aside. The values are a step of their own, so that each is computed once: a text without a
    value is bad unless it is empty. Whether the placement exists needs a join and is left to
    the callers.
    """
    keep = ["batch_id", "line_no", "vendor_id", "received_at", "placement_id"]
    revenue = F.col("revenue")
    valued = lines.select(
        *keep,
        strict_date(F.col("stat_date")).alias("stat_date"),
        *[int_value(F.col(m), allow_sign=False).alias(m) for m in MEASURES],
        F.when(revenue.rlike(MONEY_TEXT), revenue.try_cast(MONEY)).alias("revenue"),
        *[F.col(c).alias(f"_text_{c}") for c in (*MEASURES, "revenue")],
    )
    bad_measure = reduce(Column.__or__, [
        F.col(m).isNull() & F.coalesce(trim_ascii(F.col(f"_text_{m}")) != "", F.lit(False)) for m in MEASURES
    ])
    reason = (
        F.when(F.col("placement_id").isNull(), F.lit("missing_placement"))
        .when(F.col("stat_date").isNull(), F.lit("bad_date"))
        .when(bad_measure, F.lit("bad_measure"))
        .when(F.col("revenue").isNull() & (F.col("_text_revenue") != ""), F.lit("bad_revenue"))
    )
    return valued.select(*keep, "stat_date", *MEASURES, "revenue", reason.alias("local_reason"))


def typed_once(lines: DataFrame) -> DataFrame:
    """Lines typed and checked, stored once (as Parquet in the shared folder) for every
    step that follows."""
    return stage(typed_lines(lines), "typed_lines")


def quarantine(lines: DataFrame, placements: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Lines the load refuses, once per (batch_id, line_no), with the first rule broken.

    Unknown placements are found among the distinct placement ids of the
    lines (a small set after partial aggregation), and only refused lines
    are de-duplicated, so valid lines never cross the network here.
    """
    if typed is None:
        typed = typed_lines(lines)
    ids = lines.select("placement_id").filter(F.col("placement_id").isNotNull()).distinct()
    unknown = ids.join(placements.select("placement_id"), "placement_id", "left_anti") \
        .withColumn("_unknown", F.lit(True))
    flagged = typed.join(unknown, "placement_id", "left")
    reason = (
        F.when(F.col("local_reason") == "missing_placement", F.col("local_reason"))
        .when(F.col("_unknown"), F.lit("unknown_placement"))
        .otherwise(F.col("local_reason"))
    )
    return (
        flagged.select("batch_id", "line_no", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["batch_id", "line_no"])
    )


def winners(typed: DataFrame, placements: DataFrame) -> DataFrame:
    """The winning valid line per placement-day, with its version columns."""
    valid = typed.filter(F.col("local_reason").isNull())
    payload = [*VERSION, *MEASURES, "revenue"]
    best = valid.groupBy(*DAY).agg(F.max(F.struct(*payload)).alias("w"))
    known = best.join(placements.select("placement_id").distinct(), "placement_id", "left_semi")
    return known.select(*DAY, *[F.col(f"w.{c}").alias(c) for c in payload])


VERSION_TYPE = "struct<received_at:timestamp_ntz,batch_id:bigint,line_no:int>"


def with_new_ids(current: DataFrame, win: DataFrame, base_key: int) -> DataFrame:
    """``win`` with ``_new_id``: for each placement-day that ``current`` lacks, a key above ``base_key``."""
    stored = current.join(win.select(*DAY), DAY, "left_semi").select(*DAY)
    fresh = win.select(*DAY).join(stored, DAY, "left_anti")
    return win.join(assign_keys(fresh, "_new_id", DAY, base_key), DAY, "left")


def merge(current: DataFrame, win: DataFrame, base_key: int) -> DataFrame:
    """Merge winning lines into facts; returns the facts plus ``_version``.

    ``current`` holds fact rows and, optionally, ``_ov``: the version of the
    line applied to each row before (NULL for rows never touched by a line).
    A winner replaces a row's measures and revenue only when it is newer than
    that version, so re-applying old lines changes nothing. Stored rows keep
    their metric_id. ``win`` is read several times, so pass it stored.
    """
    if "_ov" not in current.columns:
        current = current.withColumn("_ov", F.lit(None).cast(VERSION_TYPE))
    payload = [*MEASURES, "revenue"]
    w = with_new_ids(current, win, base_key).select(
        *DAY, "_new_id", F.struct(*VERSION).alias("_wv"), *[F.col(c).alias(f"_w_{c}") for c in payload]
    )
    joined = current.join(w, DAY, "full_outer")
    take = F.col("_wv").isNotNull() & (F.col("_ov").isNull() | (F.col("_wv") > F.col("_ov")))
    return joined.select(
        F.coalesce("metric_id", "_new_id").alias("metric_id"),
        *DAY,
        *[F.when(take, F.col(f"_w_{c}")).otherwise(F.col(c)).alias(c) for c in payload],
        F.when(take, F.col("_wv")).otherwise(F.col("_ov")).alias("_version"),
    )


@dataclass(frozen=True)
class Upsert:
    metrics: DataFrame
    versions: DataFrame


def upsert_rows(metrics: DataFrame, lines: DataFrame, placements: DataFrame,
                versions: DataFrame | None = None, base_key: int | None = None,
                typed: DataFrame | None = None) -> DataFrame:
    """The new facts with the applied version beside each row, as one lazy frame.

    Columns are those of ``performance_metrics`` followed by received_at,
    batch_id and line_no of the line applied to the row (NULL for rows no
    line has touched). Written as it is, a reader with the declared schema
    sees the plain facts, and a later load finds the versions in the same
    files.
    """
    if typed is None:
        typed = typed_lines(lines)
    if base_key is None:
        base_key = max_key(metrics)
    current = metrics
    if versions is not None:
        current = metrics.join(
            versions.select(*DAY, F.struct(*VERSION).alias("_ov")), DAY, "left"
        )
    merged = merge(current, stage(winners(typed, placements), "winners"), base_key)
    return merged.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in PERFORMANCE_METRICS.fields],
        *[F.col(f"_version.{c}").alias(c) for c in VERSION],
    )


def upsert(metrics: DataFrame, lines: DataFrame, placements: DataFrame,
           versions: DataFrame | None = None, base_key: int | None = None,
           typed: DataFrame | None = None) -> Upsert:
    """Apply delivery lines to the stored facts.

    ``versions`` holds the version applied last per placement-day (none when
    only the initial load has been applied). ``base_key`` is the stored
    maximum metric_id that new keys stay above. ``typed`` may pass the lines
    already typed (see ``typed_once``).
    """
    # One stored copy feeds both the new facts and the new versions.
    out = upsert_rows(metrics, lines, placements, versions, base_key, typed).checkpoint()
    new_versions = out.filter(F.col("received_at").isNotNull()).select(*DAY, *VERSION)
    return Upsert(conform(out, PERFORMANCE_METRICS), new_versions)


def max_key(metrics: DataFrame) -> int:
    value = metrics.agg(F.max("metric_id").alias("m")).first()["m"]
    return int(value) if value is not None else 0


TYPED_FIELDS = ("stat_date", *MEASURES, "revenue")


def check_types(lines: DataFrame) -> DataFrame:
    """Raw fields whose text does not fit the stored column's type.

    NULL or empty text fits. Integers may carry a sign and surrounding ASCII
    blanks and must fit 32 bits; revenue must round half away from zero to a
    ``decimal(12,2)``; dates must read exactly yyyy-MM-dd and name a real day.
    """
    staged = lines.select("batch_id", "line_no", "stat_date", *MEASURES, "revenue")
    staged, rev = with_numeral(staged, trim_ascii(F.col("revenue")), "revenue", NUMERAL_SIGNED)
    given = {c: F.col(c).isNotNull() & (F.col(c) != "") for c in TYPED_FIELDS}
    bad = {
        "stat_date": given["stat_date"] & strict_date(F.col("stat_date")).isNull(),
        "revenue": given["revenue"] & ~F.coalesce(rev.in_money_range(True), F.lit(False)),
    }
    for m in MEASURES:
        bad[m] = given[m] & int_value(F.col(m), allow_sign=True).isNull()
    names = F.array(*[F.when(bad[c], F.lit(c)) for c in TYPED_FIELDS])
    return (
        staged.select("batch_id", "line_no", F.explode(names).alias("column_name"))
        .filter(F.col("column_name").isNotNull())
        .dropDuplicates(["batch_id", "line_no", "column_name"])
    )


# Reference SQL (DuckDB dialect) for the daily load.
_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _duck_measure_ok(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return (
        f"({c} IS NULL OR {t} = '' OR (regexp_full_match({t}, '[0-9]+') "
        f"AND try_cast({t} AS HUGEINT) <= 2147483647))"
    )


def _duck_measure_value(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return f"CASE WHEN {c} IS NOT NULL AND {t} <> '' THEN try_cast({t} AS INTEGER) END"


_DUCK_REVENUE_OK = (
    "(revenue IS NULL OR revenue = '' OR (regexp_full_match(revenue, '[0-9]+([.][0-9]{1,2})?') "
    "AND try_cast(revenue AS DECIMAL(38,2)) < 10000000000))"
)
_DUCK_DATE = (
    "CASE WHEN regexp_full_match(stat_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_cast(stat_date AS DATE) END"
)

DELIVERY_LINES_SQL = f"""
SELECT batch_id, line_no, received_at, placement_id, {_DUCK_DATE} AS d,
       {', '.join(f'{_duck_measure_value(m)} AS {m}' for m in MEASURES)},
       CASE WHEN revenue <> '' THEN CAST(try_cast(revenue AS DECIMAL(38,2)) AS DECIMAL(12,2)) END
         AS revenue,
       CASE WHEN placement_id IS NULL THEN 'missing_placement'
            WHEN placement_id NOT IN (SELECT placement_id FROM placements) THEN 'unknown_placement'
            WHEN {_DUCK_DATE} IS NULL THEN 'bad_date'
            WHEN NOT ({' AND '.join(_duck_measure_ok(m) for m in MEASURES)}) THEN 'bad_measure'
            WHEN NOT {_DUCK_REVENUE_OK} THEN 'bad_revenue' END AS reason
FROM (SELECT DISTINCT * FROM metric_deliveries)
"""

QUARANTINE_METRIC_DELIVERIES_SQL = f"""
SELECT DISTINCT batch_id, line_no, reason FROM ({DELIVERY_LINES_SQL}) WHERE reason IS NOT NULL
"""

INGEST_METRIC_DELIVERIES_SQL = f"""
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY placement_id, d
                                 ORDER BY received_at DESC, batch_id DESC, line_no DESC) AS rn
    FROM ({DELIVERY_LINES_SQL}) WHERE reason IS NULL
  ) WHERE rn = 1
), merged AS (
  SELECT pm.metric_id, coalesce(pm.placement_id, w.placement_id) AS placement_id,
         coalesce(pm.stat_date, w.d) AS stat_date, w.rn IS NOT NULL AS hit,
         {', '.join(f'CASE WHEN w.rn IS NOT NULL THEN w.{m} ELSE pm.{m} END AS {m}' for m in MEASURES)},
         CASE WHEN w.rn IS NOT NULL THEN w.revenue ELSE pm.revenue END AS revenue
  FROM performance_metrics pm
  FULL OUTER JOIN w ON pm.placement_id = w.placement_id AND pm.stat_date = w.d
)
SELECT coalesce(metric_id, (SELECT coalesce(max(metric_id), 0) FROM performance_metrics)
         + row_number() OVER (PARTITION BY metric_id IS NULL ORDER BY placement_id, stat_date)) AS metric_id,
       stat_date, {', '.join(MEASURES)}, revenue, placement_id
FROM merged
"""

CHECK_TYPES_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM metric_deliveries)
{' UNION '.join(
    f"SELECT batch_id, line_no, '{m}' AS column_name FROM l WHERE {m} <> '' AND NOT coalesce("
    f"regexp_full_match(trim({m}, {_WS}), '[+-]?[0-9]+') AND "
    f"try_cast(trim({m}, {_WS}) AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)"
    for m in MEASURES
)}
UNION SELECT batch_id, line_no, 'stat_date' FROM l WHERE stat_date <> '' AND {_DUCK_DATE} IS NULL
UNION SELECT batch_id, line_no, 'revenue' FROM l WHERE revenue <> '' AND NOT coalesce(
  regexp_full_match(trim(revenue, {_WS}), '[+-]?[0-9]+([.][0-9]+)?')
  AND abs(round(try_cast(trim(revenue, {_WS}) AS DECIMAL(38,10)), 2)) <= 9999999999.99, false)
"""

STREAM_METRIC_DELIVERIES_SQL = INGEST_METRIC_DELIVERIES_SQL
