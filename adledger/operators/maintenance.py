"""Routine maintenance changes built on ``changes``.

Dates such as ``as_of`` are resolved to literals once per call, so a lazy
plan that runs twice sees the same clock.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.functions.numeric import dec
from adledger.operators.changes import (
    TYPE,
    Change,
    _union,
    _violation,
    check_rows,
    delete_cascade,
    delete_rows,
    update_where,
)
from adledger.operators.rules import DEFAULT_RULES, RuleSet
from adledger.schema import MONEY, Dataset

MAX_MONEY = Decimal("9999999999.99")


def _date(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def close_ended_campaigns(ds: Dataset, as_of: dt.date | str = "2026-01-01",
                          rules: RuleSet | None = None) -> Change:
    """Close campaigns that ended before ``as_of`` and are not closed; NULL status stays."""
    ended = (
        (F.col("end_date") < _date(as_of))
        & F.col("status").isNotNull()
        & (F.col("status") != F.lit("closed"))
    )
    return update_where(ds, "campaigns", ended, {"status": F.lit("closed")}, rules,
                        name="close_ended_campaigns")


def raise_budgets(ds: Dataset, campaign_ids: DataFrame, fraction: Decimal | str,
                  rules: RuleSet | None = None, name: str = "raise_budgets") -> Change:
    """Multiply the budgets of the given campaigns by ``1 + fraction`` once, to the cent.

    The product is exact in decimal and rounded half away from zero. A result
    beyond ``decimal(12,2)`` is a type violation, so ``apply`` refuses the
    whole change before writing anything.
    """
    budgets = ds["budget_allocations"]
    hits = campaign_ids.select("campaign_id").dropDuplicates(["campaign_id"]).withColumn(
        "_hit", F.lit(True)
    )
    joined = budgets.join(hits, "campaign_id", "left")
    match = F.coalesce(F.col("_hit"), F.lit(False))
    factor = Decimal(1) + Decimal(str(fraction))
    raised = F.round(F.col("amount_allocated") * dec(factor), 2)
    overflow = match & (F.abs(raised) > dec(MAX_MONEY))
    amount = (
        F.when(overflow, F.lit(None).cast(MONEY))
        .when(match, raised.cast(MONEY))
        .otherwise(F.col("amount_allocated"))
    )
    flagged = joined.select(
        "campaign_id", amount.alias("amount_allocated"), "currency", match.alias("changed"),
        overflow.alias("_overflow"),
    )
    new_table = flagged.select("campaign_id", "amount_allocated", "currency")
    touched = flagged.filter("changed")
    after = ds.replace(budget_allocations=new_table)
    type_errors = _violation(touched.filter("_overflow"), "budget_allocations",
                             "numeric_overflow", TYPE)
    checks = check_rows(ds, after, "budget_allocations",
                        touched.filter(~F.col("_overflow")).drop("changed", "_overflow"),
                        rules, assigned=("amount_allocated",))
    # A stored row may break a rule that was added later. The raise is refused only for a
    # breach of its own; the others are reported beside the new table.
    stored = check_rows(ds, ds, "budget_allocations",
                        joined.filter(match).select(*budgets.columns), rules,
                        assigned=("amount_allocated",))
    same = ["table_name", "row_key", "rule"]
    violations = _union([type_errors, checks.join(stored.select(*same), same, "left_anti")
                         .select(*checks.columns)], budgets.sparkSession)
    return Change(name, ds, after, ("budget_allocations",),
                  {"budget_allocations": touched.drop("changed", "_overflow")}, violations,
                  {"flagged": flagged.drop("_overflow"), "standing_breaches": stored})


def bump_active_budgets(ds: Dataset, fraction: Decimal | str = "0.05",
                        rules: RuleSet | None = None) -> Change:
    """Raise the budgets of campaigns whose status is exactly 'active'."""
    active = ds["campaigns"].filter(F.col("status") == F.lit("active"))
    return raise_budgets(ds, active, fraction, rules, name="bump_active_budgets")


def bump_recently_booked_budgets(ds: Dataset, as_of: dt.date | str = "2026-06-01",
                                 days: int = 30, fraction: Decimal | str = "0.10",
                                 rules: RuleSet | None = None) -> Change:
    """Raise once the budget of each campaign with a confirmed booking since ``as_of - days``.

    There is no upper date bound. Placements with a qualifying fact are found
    first (a partial aggregation over the facts), then mapped to campaigns.
    """
    cutoff = F.date_sub(_date(as_of), days)
    recent = (
        ds["performance_metrics"]
        .filter((F.col("stat_date") >= cutoff)
                & (F.coalesce(F.col("confirmed_bookings"), F.lit(0)) > 0))
        .select("placement_id").distinct()
    )
    campaigns = ds["placements"].join(recent, "placement_id", "left_semi").select("campaign_id")
    return raise_budgets(ds, campaigns, fraction, rules, name="bump_recently_booked_budgets")


def delete_metrics_range(ds: Dataset, placement_id: int = 123,
                         start: dt.date | str = "2024-01-01",
                         end: dt.date | str = "2024-01-31") -> Change:
    """Remove one placement's daily results between two dates, both inclusive."""
    hit = (F.col("placement_id") == F.lit(placement_id)) & F.col("stat_date").between(
        _date(start), _date(end)
    )
    return delete_cascade(ds, "performance_metrics", hit, name="delete_metrics_range")


def delete_unused_assets(ds: Dataset) -> Change:
    """Remove creative assets that no placement uses."""
    assets = ds["creative_assets"]
    used = ds["placements"].select("asset_id")
    kept = assets.join(used, "asset_id", "left_semi")
    removed = assets.join(used, "asset_id", "left_anti")
    return delete_rows(ds, "creative_assets", kept, removed, name="delete_unused_assets")


def nightly_maintenance(ds: Dataset, as_of: dt.date | str = "2026-01-01",
                        fraction: Decimal | str = "0.05",
                        rules: RuleSet | None = None) -> Change:
    """Close ended campaigns, then raise active budgets, as one change on one date.

    A campaign closed by the first step is not raised by the second. Both
    tables are written together or not at all.
    """
    closed = close_ended_campaigns(ds, as_of, rules)
    raised = bump_active_budgets(closed.after, fraction, rules)
    violations = closed.violations.unionByName(raised.violations)
    return Change(
        "nightly_maintenance",
        ds,
        raised.after,
        ("campaigns", "budget_allocations"),
        {"campaigns": closed.affected["campaigns"],
         "budget_allocations": raised.affected["budget_allocations"]},
        violations,
        {"standing_breaches": raised.details["standing_breaches"]},
    )


def maintenance_dry_run(ds: Dataset) -> DataFrame:
    """Matched rows of the five routine changes at their defaults, on unchanged input."""
    changes = {
        "close_ended_campaigns": (close_ended_campaigns(ds), "campaigns"),
        "bump_active_budgets": (bump_active_budgets(ds), "budget_allocations"),
        "bump_recently_booked_budgets": (bump_recently_booked_budgets(ds), "budget_allocations"),
        "delete_metrics_range": (delete_metrics_range(ds), "performance_metrics"),
        "delete_unused_assets": (delete_unused_assets(ds), "creative_assets"),
    }
    parts = [
        change.affected[table].agg(F.count(F.lit(1)).alias("rows_affected"))
        .select(F.lit(name).alias("change_name"), "rows_affected")
        for name, (change, table) in changes.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) at the default parameters.
CLOSE_ENDED_CAMPAIGNS_SQL = """
SELECT campaign_id,
       CASE WHEN end_date < DATE '2026-01-01' AND status IS NOT NULL AND status <> 'closed'
            THEN 'closed' ELSE status END AS status,
       coalesce(end_date < DATE '2026-01-01' AND status IS NOT NULL AND status <> 'closed',
                false) AS changed
FROM campaigns
"""

BUMP_ACTIVE_BUDGETS_SQL = """
SELECT b.campaign_id,
       CASE WHEN a.campaign_id IS NOT NULL
            THEN CAST(round(b.amount_allocated * 1.05, 2) AS DECIMAL(12,2))
            ELSE b.amount_allocated END AS amount_allocated,
       a.campaign_id IS NOT NULL AS changed
FROM budget_allocations b
LEFT JOIN (SELECT DISTINCT campaign_id FROM campaigns WHERE status = 'active') a
  ON a.campaign_id = b.campaign_id
"""

BUMP_ACTIVE_BUDGETS_COUNT_SQL = """
SELECT count(*)::BIGINT AS rows_updated FROM budget_allocations
WHERE campaign_id IN (SELECT campaign_id FROM campaigns WHERE status = 'active')
"""

BUMP_RECENTLY_BOOKED_BUDGETS_SQL = """
SELECT b.campaign_id,
       CASE WHEN r.campaign_id IS NOT NULL
            THEN CAST(round(b.amount_allocated * 1.10, 2) AS DECIMAL(12,2))
            ELSE b.amount_allocated END AS amount_allocated,
       r.campaign_id IS NOT NULL AS changed
FROM budget_allocations b
LEFT JOIN (
  SELECT DISTINCT p.campaign_id
  FROM performance_metrics pm JOIN placements p ON pm.placement_id = p.placement_id
  WHERE pm.stat_date >= DATE '2026-06-01' - INTERVAL 30 DAY
    AND coalesce(pm.confirmed_bookings, 0) > 0
) r ON r.campaign_id = b.campaign_id
"""

DELETE_METRICS_RANGE_SQL = """
SELECT metric_id, placement_id, stat_date FROM performance_metrics
WHERE placement_id = 123 AND stat_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
"""

DELETE_UNUSED_ASSETS_SQL = """
SELECT a.asset_id, a.asset_type FROM creative_assets a
WHERE NOT EXISTS (SELECT 1 FROM placements p WHERE p.asset_id = a.asset_id)
"""

NIGHTLY_MAINTENANCE_SQL = """
WITH closed AS (
  SELECT campaign_id,
         CASE WHEN end_date < DATE '2026-01-01' AND status IS NOT NULL AND status <> 'closed'
              THEN 'closed' ELSE status END AS status
  FROM campaigns
)
SELECT c.campaign_id, c.status,
       CASE WHEN c.status = 'active' THEN CAST(round(b.amount_allocated * 1.05, 2) AS DECIMAL(12,2))
            ELSE b.amount_allocated END AS amount_allocated
FROM closed c LEFT JOIN budget_allocations b ON b.campaign_id = c.campaign_id
"""

DRY_RUN_MAINTENANCE_SQL = f"""
SELECT 'close_ended_campaigns' AS change_name, count(*) FILTER (WHERE changed)::BIGINT AS rows_affected
  FROM ({CLOSE_ENDED_CAMPAIGNS_SQL})
UNION ALL SELECT 'bump_active_budgets', count(*) FILTER (WHERE changed)::BIGINT
  FROM ({BUMP_ACTIVE_BUDGETS_SQL})
UNION ALL SELECT 'bump_recently_booked_budgets', count(*) FILTER (WHERE changed)::BIGINT
  FROM ({BUMP_RECENTLY_BOOKED_BUDGETS_SQL})
UNION ALL SELECT 'delete_metrics_range', count(*)::BIGINT FROM ({DELETE_METRICS_RANGE_SQL})
UNION ALL SELECT 'delete_unused_assets', count(*)::BIGINT FROM ({DELETE_UNUSED_ASSETS_SQL})
"""

DELETE_CASCADE_SQL = """
WITH gone_c AS (SELECT campaign_id FROM campaigns WHERE status = 'closed'),
     gone_p AS (SELECT placement_id FROM placements WHERE campaign_id IN (SELECT campaign_id FROM gone_c))
SELECT 'campaigns' AS table_name, (SELECT count(*) FROM gone_c)::BIGINT AS rows_removed
UNION ALL SELECT 'channels', 0::BIGINT
UNION ALL SELECT 'media_vendors', 0::BIGINT
UNION ALL SELECT 'creative_assets', 0::BIGINT
UNION ALL SELECT 'placements', (SELECT count(*) FROM gone_p)::BIGINT
UNION ALL SELECT 'budget_allocations',
  (SELECT count(*) FROM budget_allocations WHERE campaign_id IN (SELECT campaign_id FROM gone_c))::BIGINT
UNION ALL SELECT 'performance_metrics',
  (SELECT count(*) FROM performance_metrics WHERE placement_id IN (SELECT placement_id FROM gone_p))::BIGINT
"""

UPDATE_VENDOR_TERMS_SQL = """
SELECT vendor_id,
       CASE WHEN name IS NULL THEN 'not_null'
            WHEN NOT regexp_full_match(email, '[^@ \\t\\n\\r\\f\\x0B]+@[^@ \\t\\n\\r\\f\\x0B]+\\.[^@ \\t\\n\\r\\f\\x0B]+')
            THEN 'vendor_email' END AS violation
FROM media_vendors WHERE billing_terms IS NULL
"""
