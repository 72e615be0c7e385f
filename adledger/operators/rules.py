"""Integrity rules over the stored tables.

Row rules are SQL conditions, so a rule set can be saved next to the data and
added to at run time. A row breaks a rule only when its condition is *false*;
NULL passes, as a table check does. Rules added "not valid" bind only rows
written later, yet an audit still reports the stored rows that break them.

Key rules group by the key (a shuffle with map-side partial counts, so a hot
key never gathers in one task), and foreign keys are anti-joins, which
adaptive execution splits when one parent holds a large share of children.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.schema import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, STORED_TABLES, Dataset
from adledger.session import lasting_dir, path_exists

# Allowed values of the four enumerated columns.
CAMPAIGN_STATUSES = ("active", "planned", "paused", "closed")
RATE_MODELS = ("CPM", "CPC", "FLAT", "CPA")
BILLING_TERMS = ("NET15", "NET30", "NET45", "NET60", "PREPAID")
ASSET_TYPES = ("image", "video", "text", "audio")

# Characters that are not '@' and not ASCII white space (Java regex class).
_EMAIL_PART = r"[^@ \t\n\r\f\x0B]+"
EMAIL_PATTERN = rf"\A{_EMAIL_PART}@{_EMAIL_PART}\.{_EMAIL_PART}\z"
DIMENSIONS_PATTERN = r"\A[1-9][0-9]*x[1-9][0-9]*\z"
CURRENCY_PATTERN = r"\A[A-Z]{3}\z"


def _in_list(column: str, values: tuple[str, ...]) -> str:
    return f"{column} IN ({', '.join(repr(v) for v in values)})"


@dataclass(frozen=True)
class RowRule:
    """A named condition every row of ``table`` must not make false.

    ``validated`` is False for a rule added without checking stored rows; it
    then binds only rows written later. ``enum_column`` marks rules reported as
    (table_name, row_key, bad_value); others report ``report_columns``.
    """

    name: str
    table: str
    condition: str
    validated: bool = True
    enum_column: str | None = None
    report_columns: tuple[str, ...] = ()

    def holds(self) -> Column:
        return F.expr(self.condition)

    def broken(self) -> Column:
        """True exactly where the condition is false (NULL passes)."""
        return F.coalesce(~self.holds(), F.lit(False))

    def to_json(self) -> dict:
        return asdict(self)


DEFAULT_ROW_RULES: tuple[RowRule, ...] = (
    RowRule("campaign_status", "campaigns", _in_list("status", CAMPAIGN_STATUSES),
            enum_column="status"),
    RowRule("rate_model", "channels", _in_list("rate_model", RATE_MODELS),
            enum_column="rate_model"),
    RowRule("billing_terms", "media_vendors", _in_list("billing_terms", BILLING_TERMS),
            enum_column="billing_terms"),
    RowRule("asset_type", "creative_assets", _in_list("asset_type", ASSET_TYPES),
            enum_column="asset_type"),
    RowRule("flight_dates", "placements", "flight_end >= flight_start",
            report_columns=("placement_id", "flight_start", "flight_end")),
    RowRule("campaign_dates", "campaigns", "end_date >= start_date",
            report_columns=("campaign_id", "start_date", "end_date")),
    RowRule("vendor_email", "media_vendors", f"email RLIKE r'{EMAIL_PATTERN}'",
            validated=False, report_columns=("vendor_id", "email")),
    RowRule(
        "asset_duration",
        "creative_assets",
        "(asset_type = 'video' AND duration_sec > 0) "
        "OR (asset_type <> 'video' AND duration_sec IS NULL)",
        validated=False,
        report_columns=("asset_id", "asset_type", "duration_sec"),
    ),
    RowRule("dimensions_format", "creative_assets", f"dimensions RLIKE r'{DIMENSIONS_PATTERN}'",
            report_columns=("asset_id", "dimensions")),
    RowRule("currency_format", "budget_allocations", f"currency RLIKE r'{CURRENCY_PATTERN}'",
            validated=False, report_columns=("campaign_id", "currency")),
    RowRule("budget_nonnegative", "budget_allocations", "amount_allocated >= 0",
            validated=False, report_columns=("campaign_id", "amount_allocated")),
    RowRule(
        "nonnegative_metrics",
        "performance_metrics",
        " AND ".join(
            f"{c} >= 0"
            for c in (
                "impressions", "clicks", "engagements", "reach",
                "booking_requests", "confirmed_bookings", "revenue",
            )
        ),
        validated=False,
        report_columns=("metric_id", "placement_id", "stat_date"),
    ),
)


@dataclass(frozen=True)
class RuleSet:
    """An immutable collection of row rules; adding one returns a new set."""

    rules: tuple[RowRule, ...] = DEFAULT_ROW_RULES

    def for_table(self, table: str) -> tuple[RowRule, ...]:
        return tuple(r for r in self.rules if r.table == table)

    def get(self, name: str) -> RowRule:
        for rule in self.rules:
            if rule.name == name:
                return rule
        raise KeyError(name)

    def with_rule(self, rule: RowRule) -> "RuleSet":
        kept = tuple(r for r in self.rules if not (r.name == rule.name and r.table == rule.table))
        return RuleSet(kept + (rule,))

    def to_json(self) -> str:
        return json.dumps([r.to_json() for r in self.rules], sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "RuleSet":
        saved = json.loads(text)
        return RuleSet(tuple(RowRule(**{**d, "report_columns": tuple(d["report_columns"])}) for d in saved))


DEFAULT_RULES = RuleSet()


def rule_violations(ds: Dataset, rule: RowRule) -> DataFrame:
    """Rows of the rule's table for which the condition is false."""
    return ds[rule.table].filter(rule.broken())


def rule_report(ds: Dataset, rule: RowRule) -> DataFrame:
    """Failing rows in the rule's report shape."""
    bad = rule_violations(ds, rule)
    if rule.enum_column:
        return bad.select(
            F.lit(rule.table).alias("table_name"),
            F.col(PRIMARY_KEYS[rule.table]).alias("row_key"),
            F.col(rule.enum_column).alias("bad_value"),
        )
    return bad.select(*rule.report_columns)


def check_rule(ds: Dataset, name: str, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    return rule_report(ds, rules.get(name))


def check_campaign_status(ds: Dataset) -> DataFrame:
    return check_rule(ds, "campaign_status")


def check_rate_model(ds: Dataset) -> DataFrame:
    return check_rule(ds, "rate_model")


def check_billing_terms(ds: Dataset) -> DataFrame:
    return check_rule(ds, "billing_terms")


def check_asset_type(ds: Dataset) -> DataFrame:
    return check_rule(ds, "asset_type")


def check_flight_dates(ds: Dataset) -> DataFrame:
    return check_rule(ds, "flight_dates")


def check_campaign_dates(ds: Dataset) -> DataFrame:
    return check_rule(ds, "campaign_dates")


def check_vendor_email(ds: Dataset) -> DataFrame:
    return check_rule(ds, "vendor_email")


def check_asset_duration(ds: Dataset) -> DataFrame:
    return check_rule(ds, "asset_duration")


def check_dimensions_format(ds: Dataset) -> DataFrame:
    return check_rule(ds, "dimensions_format")


def check_currency_format(ds: Dataset) -> DataFrame:
    return check_rule(ds, "currency_format")


def check_budget_nonnegative(ds: Dataset) -> DataFrame:
    return check_rule(ds, "budget_nonnegative")


def check_nonnegative_metrics(ds: Dataset) -> DataFrame:
    return check_rule(ds, "nonnegative_metrics")


def _union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def null_cells(df: DataFrame, table: str) -> DataFrame:
    """One row per (row, declared NOT NULL column) holding NULL, from one scan."""
    key = PRIMARY_KEYS[table]
    cols = NOT_NULL[table]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return (
        df.filter(any_null)
        .select(F.col(key).alias("row_key"), F.explode(names).alias("column_name"))
        .filter(F.col("column_name").isNotNull())
        .select(F.lit(table).alias("table_name"), "column_name", "row_key")
    )


def check_not_null(ds: Dataset) -> DataFrame:
    return _union_all(null_cells(ds[t], t) for t in STORED_TABLES)


def repeated_keys(df: DataFrame, table: str) -> DataFrame:
    key = PRIMARY_KEYS[table]
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter((F.col("copies") > 1) | F.col("key_value").isNull())
        .select(F.lit(table).alias("table_name"), "key_value", "copies")
    )


def check_primary_key(ds: Dataset) -> DataFrame:
    return _union_all(repeated_keys(ds[t], t) for t in STORED_TABLES)


def check_unique_placement_day(ds: Dataset) -> DataFrame:
    pm = ds["performance_metrics"]
    return (
        pm.filter(F.col("placement_id").isNotNull() & F.col("stat_date").isNotNull())
        .groupBy("placement_id", "stat_date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def check_foreign_keys(ds: Dataset) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row, one row per such reference.

    All references of a row are unfolded first, so each child table is scanned once and one
    anti-join tests them all.
    """
    references = []
    for table in dict.fromkeys(fk.child for fk in FOREIGN_KEYS):
        held = F.array(*[
            F.struct(F.lit(fk.parent).alias("parent"), F.lit(fk.column).alias("fk_column"),
                     F.col(fk.column).alias("missing_value"))
            for fk in FOREIGN_KEYS if fk.child == table
        ])
        references.append(ds[table].select(
            F.lit(table).alias("child_table"), F.col(PRIMARY_KEYS[table]).alias("row_key"),
            F.explode(held).alias("held")))
    keys = [
        ds[parent].select(F.lit(parent).alias("parent"), F.col(PRIMARY_KEYS[parent]).alias("missing_value"))
        for parent in dict.fromkeys(fk.parent for fk in FOREIGN_KEYS)
    ]
    return (
        _union_all(references).select("child_table", "row_key", "held.*")
        .filter(F.col("missing_value").isNotNull())
        .join(_union_all(keys), ["parent", "missing_value"], "left_anti")
        .select("child_table", "fk_column", "row_key", "missing_value")
    )


AUDIT_ORDER = (
    "not_null",
    "primary_key",
    "unique_placement_day",
    "foreign_key",
    "campaign_status",
    "rate_model",
    "billing_terms",
    "asset_type",
    "flight_dates",
    "campaign_dates",
    "vendor_email",
    "asset_duration",
    "dimensions_format",
    "currency_format",
    "budget_nonnegative",
    "nonnegative_metrics",
)


def audit_integrity(ds: Dataset, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """How many rows break each rule, one row per rule, 0 included.

    Each table is scanned once for its NOT NULL columns and all its row rules
    together; keys and foreign keys add one grouping or anti-join each.
    """
    parts = []
    for table in STORED_TABLES:
        nulls = sum((F.col(c).isNull().cast("bigint") for c in NOT_NULL[table]), F.lit(0))
        counted = [("not_null", "*", F.coalesce(F.sum(nulls), F.lit(0)))]
        counted += [(r.name, table, F.count_if(r.broken())) for r in rules.for_table(table)]
        counts = ds[table].agg(*[n.cast("bigint").alias(f"n{i}") for i, (_, _, n) in enumerate(counted)])
        lines = F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.lit(where).alias("table_name"), F.col(f"n{i}").alias("violations"))
            for i, (rule, where, _) in enumerate(counted)
        ])
        parts.append(counts.select(F.explode(lines).alias("line")).select("line.*"))
    pk = check_primary_key(ds).agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("v"))
    parts.append(pk.select(F.lit("primary_key").alias("rule"), F.lit("*").alias("table_name"),
                           F.col("v").alias("violations")))
    upd = check_unique_placement_day(ds).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("v")
    )
    parts.append(upd.select(F.lit("unique_placement_day").alias("rule"),
                            F.lit("performance_metrics").alias("table_name"),
                            F.col("v").alias("violations")))
    fk = check_foreign_keys(ds).agg(F.count(F.lit(1)).cast("bigint").alias("v"))
    parts.append(fk.select(F.lit("foreign_key").alias("rule"), F.lit("*").alias("table_name"),
                           F.col("v").alias("violations")))
    return _union_all(parts).groupBy("rule", "table_name").agg(F.sum("violations").alias("violations"))


def audit_samples(ds: Dataset, per_rule: int = 10, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Up to ``per_rule`` failing keys of each row rule, lowest keys first.

    Each sample is a distributed top-k, so a rule broken by most rows never
    gathers its failures in one task or on the driver.
    """
    samples = []
    for r in rules.rules:
        key = PRIMARY_KEYS[r.table]
        samples.append(
            rule_violations(ds, r).select(F.col(key).alias("row_key"))
            .orderBy("row_key").limit(per_rule)
            .select(F.lit(r.name).alias("rule"), F.lit(r.table).alias("table_name"), "row_key")
        )
    return _union_all(samples)


@dataclass(frozen=True)
class RuleAdded:
    rules: RuleSet
    report: DataFrame


def add_rule(
    ds: Dataset,
    table: str,
    name: str,
    condition: str,
    validate: bool = True,
    rules: RuleSet = DEFAULT_RULES,
) -> RuleAdded:
    """Add or replace a named row rule.

    A validated rule is added only when no stored row makes it false; a rule
    added without validation is kept regardless and binds later writes only.
    The report has one row: rule_name, violations among stored rows, added.
    """
    rule = RowRule(name, table, condition, validated=validate)
    violations = ds[table].agg(F.count_if(rule.broken()).cast("bigint").alias("violations"))
    count = violations.first()["violations"]
    added = (count == 0) or not validate
    new_rules = rules.with_rule(rule) if added else rules
    spark = SparkSession.getActiveSession()
    report = spark.createDataFrame(
        [(name, int(count), bool(added))], "rule_name string, violations bigint, added boolean"
    )
    return RuleAdded(rules=new_rules, report=report)


def save_rules(spark: SparkSession, rules: RuleSet, path: str) -> None:
    """Store a rule set as one JSON text file under ``path``."""
    spark.createDataFrame([(rules.to_json(),)], "rules string").coalesce(1).write.mode(
        "errorifexists"
    ).text(path)


def load_rules(spark: SparkSession, path: str) -> RuleSet:
    text = spark.read.text(path).first()[0]
    return RuleSet.from_json(text)


def _editions(spark: SparkSession, root: str) -> tuple[str, int]:
    """The folder of the rule sets stored for ``root``, and how many there are."""
    folder = lasting_dir(spark, "rules", root)
    if not path_exists(spark, folder):
        return folder, 0
    names = spark.read.text(folder, recursiveFileLookup=True).select(F.input_file_name().alias("file"))
    last = names.agg(F.max(F.regexp_extract("file", r"edition-(\d+)", 1).cast("int"))).first()[0]
    return folder, last or 0


def stored_rules(spark: SparkSession, root: str) -> RuleSet:
    """The rules in force for the tables below ``root``: the default ones and those added since."""
    folder, last = _editions(spark, root)
    return load_rules(spark, f"{folder}/edition-{last}") if last else DEFAULT_RULES


def store_rules(spark: SparkSession, root: str, rules: RuleSet) -> None:
    """Put ``rules`` in force for all later changes of the tables below ``root``.

    Each edition is a folder of its own. Of two jobs that store one at the same time, the second fails.
    """
    folder, last = _editions(spark, root)
    save_rules(spark, rules, f"{folder}/edition-{last + 1}")


# Reference SQL (DuckDB dialect) for the rule checks. DuckDB's regular
# expressions use RE2, so white space is spelled out and matches are whole.
_DUCK_SPACE = r"[^@ \t\n\r\f\x0B]+"


def _duck_enum(table: str, key: str, column: str, values: tuple[str, ...]) -> str:
    return (
        f"SELECT '{table}' AS table_name, {key} AS row_key, {column} AS bad_value FROM {table} "
        f"WHERE NOT ({_in_list(column, values)})"
    )


CHECK_CAMPAIGN_STATUS_SQL = _duck_enum("campaigns", "campaign_id", "status", CAMPAIGN_STATUSES)
CHECK_RATE_MODEL_SQL = _duck_enum("channels", "channel_id", "rate_model", RATE_MODELS)
CHECK_BILLING_TERMS_SQL = _duck_enum("media_vendors", "vendor_id", "billing_terms", BILLING_TERMS)
CHECK_ASSET_TYPE_SQL = _duck_enum("creative_assets", "asset_id", "asset_type", ASSET_TYPES)
CHECK_FLIGHT_DATES_SQL = (
    "SELECT placement_id, flight_start, flight_end FROM placements WHERE flight_end < flight_start"
)
CHECK_CAMPAIGN_DATES_SQL = (
    "SELECT campaign_id, start_date, end_date FROM campaigns WHERE end_date < start_date"
)
CHECK_VENDOR_EMAIL_SQL = (
    "SELECT vendor_id, email FROM media_vendors "
    f"WHERE NOT regexp_full_match(email, '{_DUCK_SPACE}@{_DUCK_SPACE}\\.{_DUCK_SPACE}')"
)
CHECK_ASSET_DURATION_SQL = """
SELECT asset_id, asset_type, duration_sec FROM creative_assets
WHERE NOT ((asset_type = 'video' AND duration_sec > 0)
           OR (asset_type <> 'video' AND duration_sec IS NULL))
"""
CHECK_DIMENSIONS_FORMAT_SQL = (
    "SELECT asset_id, dimensions FROM creative_assets "
    "WHERE NOT regexp_full_match(dimensions, '[1-9][0-9]*x[1-9][0-9]*')"
)
CHECK_CURRENCY_FORMAT_SQL = (
    "SELECT campaign_id, currency FROM budget_allocations "
    "WHERE NOT regexp_full_match(currency, '[A-Z]{3}')"
)
CHECK_BUDGET_NONNEGATIVE_SQL = (
    "SELECT campaign_id, amount_allocated FROM budget_allocations WHERE amount_allocated < 0"
)
CHECK_NONNEGATIVE_METRICS_SQL = """
SELECT metric_id, placement_id, stat_date FROM performance_metrics
WHERE NOT (impressions >= 0 AND clicks >= 0 AND engagements >= 0 AND reach >= 0
           AND booking_requests >= 0 AND confirmed_bookings >= 0 AND revenue >= 0)
"""
CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CASE WHEN '{c}' = '{PRIMARY_KEYS[t]}' THEN NULL ELSE {PRIMARY_KEYS[t]} END AS row_key "
    f"FROM {t} WHERE {c} IS NULL"
    for t in STORED_TABLES
    for c in NOT_NULL[t]
)
CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*)::BIGINT AS copies FROM {t} "
    f"GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in PRIMARY_KEYS.items()
)
CHECK_UNIQUE_PLACEMENT_DAY_SQL = """
SELECT placement_id, stat_date, count(*)::BIGINT AS copies FROM performance_metrics
WHERE placement_id IS NOT NULL AND stat_date IS NOT NULL
GROUP BY placement_id, stat_date HAVING count(*) > 1
"""
CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{fk.child}' AS child_table, '{fk.column}' AS fk_column, "
    f"c.{PRIMARY_KEYS[fk.child]} AS row_key, c.{fk.column} AS missing_value "
    f"FROM {fk.child} c WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_key} = c.{fk.column})"
    for fk in FOREIGN_KEYS
)
ADD_RULE_SQL = """
SELECT 'bookings_within_requests' AS rule_name,
       count(*) FILTER (WHERE NOT (confirmed_bookings <= booking_requests))::BIGINT AS violations,
       count(*) FILTER (WHERE NOT (confirmed_bookings <= booking_requests)) = 0 AS added
FROM performance_metrics
"""

AUDIT_INTEGRITY_SQL = f"""
SELECT 'not_null' AS rule, '*' AS table_name, count(*)::BIGINT AS violations
  FROM ({CHECK_NOT_NULL_SQL})
UNION ALL SELECT 'primary_key', '*', coalesce(sum(copies), 0)::BIGINT FROM ({CHECK_PRIMARY_KEY_SQL})
UNION ALL SELECT 'unique_placement_day', 'performance_metrics', coalesce(sum(copies), 0)::BIGINT
  FROM ({CHECK_UNIQUE_PLACEMENT_DAY_SQL})
UNION ALL SELECT 'foreign_key', '*', count(*)::BIGINT FROM ({CHECK_FOREIGN_KEYS_SQL})
UNION ALL SELECT 'campaign_status', 'campaigns', count(*)::BIGINT FROM ({CHECK_CAMPAIGN_STATUS_SQL})
UNION ALL SELECT 'rate_model', 'channels', count(*)::BIGINT FROM ({CHECK_RATE_MODEL_SQL})
UNION ALL SELECT 'billing_terms', 'media_vendors', count(*)::BIGINT FROM ({CHECK_BILLING_TERMS_SQL})
UNION ALL SELECT 'asset_type', 'creative_assets', count(*)::BIGINT FROM ({CHECK_ASSET_TYPE_SQL})
UNION ALL SELECT 'flight_dates', 'placements', count(*)::BIGINT FROM ({CHECK_FLIGHT_DATES_SQL})
UNION ALL SELECT 'campaign_dates', 'campaigns', count(*)::BIGINT FROM ({CHECK_CAMPAIGN_DATES_SQL})
UNION ALL SELECT 'vendor_email', 'media_vendors', count(*)::BIGINT FROM ({CHECK_VENDOR_EMAIL_SQL})
UNION ALL SELECT 'asset_duration', 'creative_assets', count(*)::BIGINT
  FROM ({CHECK_ASSET_DURATION_SQL})
UNION ALL SELECT 'dimensions_format', 'creative_assets', count(*)::BIGINT
  FROM ({CHECK_DIMENSIONS_FORMAT_SQL})
UNION ALL SELECT 'currency_format', 'budget_allocations', count(*)::BIGINT
  FROM ({CHECK_CURRENCY_FORMAT_SQL})
UNION ALL SELECT 'budget_nonnegative', 'budget_allocations', count(*)::BIGINT
  FROM ({CHECK_BUDGET_NONNEGATIVE_SQL})
UNION ALL SELECT 'nonnegative_metrics', 'performance_metrics', count(*)::BIGINT
  FROM ({CHECK_NONNEGATIVE_METRICS_SQL})
"""
