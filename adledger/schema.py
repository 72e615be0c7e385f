"""Declared schema of the seven stored tables and the two raw inputs.

Every table has one explicit ``StructType``; nothing is ever inferred. Keys are
64-bit, money is ``decimal(12,2)`` and timestamps carry no time zone. The module
also records, as plain data, which columns are keys, which must not be NULL,
which columns have defaults and how the foreign keys run, so that rules,
changes and restores are all driven from one description.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
# Spark widens a sum of decimal(12,2) by ten digits; reports keep that type.
MONEY_SUM = DecimalType(22, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CAMPAIGNS = _struct(
    ("campaign_id", LongType()),
    ("name", StringType()),
    ("objective", StringType()),
    ("status", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("ramp_up_phase", BooleanType()),
    ("season", StringType()),
    ("target_region", StringType()),
)

CHANNELS = _struct(
    ("channel_id", LongType()),
    ("channel_name", StringType()),
    ("subtype", StringType()),
    ("rate_model", StringType()),
)

MEDIA_VENDORS = _struct(
    ("vendor_id", LongType()),
    ("name", StringType()),
    ("contact_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("billing_terms", StringType()),
)

CREATIVE_ASSETS = _struct(
    ("asset_id", LongType()),
    ("asset_type", StringType()),
    ("title", StringType()),
    ("url_or_path", StringType()),
    ("dimensions", StringType()),
    ("duration_sec", IntegerType()),
    ("created_at", TimestampNTZType()),
    ("compliance_ok", BooleanType()),
)

PLACEMENTS = _struct(
    ("placement_id", LongType()),
    ("campaign_id", LongType()),
    ("channel_id", LongType()),
    ("vendor_id", LongType()),
    ("asset_id", LongType()),
    ("flight_start", DateType()),
    ("flight_end", DateType()),
)

BUDGET_ALLOCATIONS = _struct(
    ("campaign_id", LongType()),
    ("amount_allocated", MONEY),
    ("currency", StringType()),
)

MEASURES = (
    "impressions",
    "clicks",
    "engagements",
    "reach",
    "booking_requests",
    "confirmed_bookings",
)

PERFORMANCE_METRICS = _struct(
    ("metric_id", LongType()),
    ("stat_date", DateType()),
    *[(m, IntegerType()) for m in MEASURES],
    ("revenue", MONEY),
    ("placement_id", LongType()),
)

# Raw inputs, kept as text exactly as they arrive.
METRIC_DELIVERIES = _struct(
    ("batch_id", LongType()),
    ("line_no", IntegerType()),
    ("vendor_id", LongType()),
    ("received_at", TimestampNTZType()),
    ("placement_id", LongType()),
    ("stat_date", StringType()),
    *[(m, StringType()) for m in MEASURES],
    ("revenue", StringType()),
)

CAMPAIGN_INTAKE = _struct(
    ("request_id", LongType()),
    ("submitted_at", TimestampNTZType()),
    ("source", StringType()),
    ("name", StringType()),
    ("objective", StringType()),
    ("status", StringType()),
    ("start_date", StringType()),
    ("end_date", StringType()),
    ("ramp_up_phase", StringType()),
    ("season", StringType()),
    ("target_region", StringType()),
    ("amount_allocated", StringType()),
    ("currency", StringType()),
)

# Read beside the stored tables: what placements cost per day, in US dollars, and currency rates.
PLACEMENT_SPEND = _struct(("placement_id", LongType()), ("stat_date", DateType()), ("spend", MONEY))
EXCHANGE_RATES = _struct(
    ("currency", StringType()), ("rate_date", DateType()), ("rate_to_usd", DecimalType(12, 6))
)

# Stored tables in parent-before-child order: restores write in this order,
# cascades and reports list tables in it.
STORED_TABLES: tuple[str, ...] = (
    "campaigns",
    "channels",
    "media_vendors",
    "creative_assets",
    "placements",
    "budget_allocations",
    "performance_metrics",
)

SCHEMAS: dict[str, StructType] = {
    "campaigns": CAMPAIGNS,
    "channels": CHANNELS,
    "media_vendors": MEDIA_VENDORS,
    "creative_assets": CREATIVE_ASSETS,
    "placements": PLACEMENTS,
    "budget_allocations": BUDGET_ALLOCATIONS,
    "performance_metrics": PERFORMANCE_METRICS,
    "metric_deliveries": METRIC_DELIVERIES,
    "campaign_intake": CAMPAIGN_INTAKE,
    "placement_spend": PLACEMENT_SPEND,
    "exchange_rates": EXCHANGE_RATES,
}

PRIMARY_KEYS: dict[str, str] = {
    "campaigns": "campaign_id",
    "channels": "channel_id",
    "media_vendors": "vendor_id",
    "creative_assets": "asset_id",
    "placements": "placement_id",
    "budget_allocations": "campaign_id",
    "performance_metrics": "metric_id",
}

# Columns declared NOT NULL, keys included.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "campaigns": ("campaign_id", "name", "start_date", "end_date"),
    "channels": ("channel_id", "channel_name"),
    "media_vendors": ("vendor_id", "name"),
    "creative_assets": ("asset_id",),
    "placements": (
        "placement_id",
        "campaign_id",
        "channel_id",
        "vendor_id",
        "asset_id",
        "flight_start",
        "flight_end",
    ),
    "budget_allocations": ("campaign_id", "amount_allocated", "currency"),
    "performance_metrics": ("metric_id", "stat_date", "placement_id"),
}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_key: str


# All six references cascade on delete.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("placements", "campaign_id", "campaigns", "campaign_id"),
    ForeignKey("placements", "channel_id", "channels", "channel_id"),
    ForeignKey("placements", "vendor_id", "media_vendors", "vendor_id"),
    ForeignKey("placements", "asset_id", "creative_assets", "asset_id"),
    ForeignKey("budget_allocations", "campaign_id", "campaigns", "campaign_id"),
    ForeignKey("performance_metrics", "placement_id", "placements", "placement_id"),
)

# Column defaults applied when an insert omits the column. ``"now"`` stands for
# the timestamp a change is given, resolved once per call.
DEFAULTS: dict[str, dict[str, object]] = {
    "campaigns": {"ramp_up_phase": False},
    "creative_assets": {"created_at": "now", "compliance_ok": True},
}

# Keys that the store generates when an insert omits them (all but the budget's).
GENERATED_KEYS: dict[str, str] = {
    t: k for t, k in PRIMARY_KEYS.items() if t != "budget_allocations"
}


def children_of(table: str) -> tuple[ForeignKey, ...]:
    return tuple(fk for fk in FOREIGN_KEYS if fk.parent == table)


def parents_of(table: str) -> tuple[ForeignKey, ...]:
    return tuple(fk for fk in FOREIGN_KEYS if fk.child == table)


class Dataset(Mapping[str, DataFrame]):
    """An immutable map from table name to DataFrame.

    Changes never mutate a dataset; they build a new one with ``replace``.
    """

    def __init__(self, tables: Mapping[str, DataFrame], rules=None):
        self._tables = dict(tables)
        #: The ``RuleSet`` that changes to these tables keep; None stands for the default rules.
        self.rules = rules

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def replace(self, **tables: DataFrame) -> "Dataset":
        merged = dict(self._tables)
        merged.update(tables)
        return Dataset(merged, self.rules)

    def stored(self) -> "Dataset":
        return Dataset({t: self._tables[t] for t in STORED_TABLES if t in self._tables})

    def conform(self) -> "Dataset":
        """Project every table onto its declared columns and types, in order."""
        out = {}
        for name, df in self._tables.items():
            schema = SCHEMAS.get(name)
            out[name] = conform(df, schema) if schema is not None else df
        return Dataset(out)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
