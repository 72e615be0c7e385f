"""Campaign requests: validate raw text rows and turn them into campaigns and budgets.

Requests arrive as text typed by planners and partners. Each row is judged on
its own (a resubmitted duplicate is judged again) and gets either typed
values or the first check it fails. Accepted rows become a campaign and its
budget with a new key; both tables are written together or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.functions.text import (
    empty_to_null,
    flag_value,
    strict_date,
    trim_ascii,
    with_numeral,
)
from adledger.operators.changes import Change, _union, check_rows
from adledger.operators.keys import assign_keys, current_max
from adledger.operators.rules import CAMPAIGN_STATUSES, CURRENCY_PATTERN, DEFAULT_RULES, RuleSet
from adledger.operators.views import ACTIVE_CAMPAIGNS
from adledger.schema import BUDGET_ALLOCATIONS, CAMPAIGNS, Dataset, conform
from adledger.session import stage

# Checks in the order they are reported; a row's reason is the first it fails.
INTAKE_CHECKS = (
    "missing_name",
    "bad_status",
    "bad_start_date",
    "bad_end_date",
    "end_before_start",
    "bad_ramp_up_phase",
    "bad_amount",
    "bad_currency",
)

ORDER = ("submitted_at", "request_id")


def parse_intake(intake: DataFrame) -> DataFrame:
    """Typed campaign and budget values per request, plus ``reason`` (NULL when accepted)."""
    cols = ("name", "objective", "status", "season", "target_region", "start_date", "end_date",
            "ramp_up_phase", "amount_allocated", "currency")
    staged = intake.select(
        "request_id", "submitted_at", *[empty_to_null(F.col(c)).alias(c) for c in cols]
    )
    staged = staged.withColumn("_start", strict_date(F.col("start_date"))).withColumn(
        "_end", strict_date(F.col("end_date"))
    ).withColumn("_ramp", flag_value(F.col("ramp_up_phase")))
    staged, amount = with_numeral(staged, trim_ascii(F.col("amount_allocated")), "amount")
    staged = staged.withColumn("_amount_ok", amount.in_money_range(allow_negative=False))
    start, end, ramp = F.col("_start"), F.col("_end"), F.col("_ramp")
    status = F.col("status")
    checks: list[tuple[str, Column]] = [
        ("missing_name", F.col("name").isNull()),
        ("bad_status", status.isNotNull() & ~status.isin(*CAMPAIGN_STATUSES)),
        ("bad_start_date", start.isNull()),
        ("bad_end_date", end.isNull()),
        ("end_before_start", end < start),
        ("bad_ramp_up_phase", F.col("ramp_up_phase").isNotNull() & ramp.isNull()),
        ("bad_amount", ~F.coalesce(F.col("_amount_ok"), F.lit(False))),
        ("bad_currency", ~F.coalesce(F.col("currency").rlike(CURRENCY_PATTERN), F.lit(False))),
    ]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    staged = staged.withColumn("reason", reason)
    out = staged.select(
        "request_id",
        "submitted_at",
        "name",
        "objective",
        "status",
        start.alias("start_date"),
        end.alias("end_date"),
        ramp.alias("ramp_up_phase"),
        "season",
        "target_region",
        F.when(F.col("reason").isNull(), amount.value()).alias("amount_allocated"),
        "currency",
        "reason",
    )
    return out


def assign_request_keys(ds: Dataset, requests: DataFrame) -> DataFrame:
    """Give each request a new campaign_id above the stored maximum, in request order."""
    base = current_max(ds["campaigns"], "campaign_id")
    return assign_keys(requests, "campaign_id", list(ORDER), base)


def _campaign_rows(rows: DataFrame) -> DataFrame:
    return conform(rows, CAMPAIGNS)


def _budget_rows(rows: DataFrame) -> DataFrame:
    return conform(rows, BUDGET_ALLOCATIONS)


def load_requests(ds: Dataset, intake: DataFrame, rules: RuleSet | None = None,
                  only_active: bool = False) -> tuple[Change, DataFrame]:
    """Accept valid requests as new campaigns with budgets.

    Returns the change (campaigns and budgets appended together) and one row
    per request: request_id, reason (NULL when accepted) and campaign_id
    (NULL when rejected). With ``only_active`` the campaigns go through the
    active-campaigns view, which refuses any row whose status is not 'active'.
    """
    # Parsing and numbering run once; every check below reads the stored result.
    parsed = stage(parse_intake(intake), "intake_parsed")
    if only_active:
        refused = ~ACTIVE_CAMPAIGNS.shows()
        parsed = parsed.withColumn(
            "reason",
            F.when(F.col("reason").isNull() & refused, F.lit("view_check"))
            .otherwise(F.col("reason")),
        )
    accepted = stage(assign_request_keys(ds, parsed.filter(F.col("reason").isNull())),
                     "intake_keyed")
    new_campaigns = _campaign_rows(accepted)
    new_budgets = _budget_rows(accepted)
    after = ds.replace(
        campaigns=ds["campaigns"].unionByName(new_campaigns),
        budget_allocations=ds["budget_allocations"].unionByName(new_budgets),
    )
    view = ACTIVE_CAMPAIGNS if only_active else None
    violations = _union(
        [
            check_rows(ds, after, "campaigns", new_campaigns, rules, view),
            check_rows(ds, after, "budget_allocations", new_budgets, rules),
        ],
        intake.sparkSession,
    )
    outcome = parsed.select("request_id", "reason").join(
        accepted.select("request_id", "campaign_id"), "request_id", "left"
    )
    change = Change(
        "load_campaign_intake", ds, after, ("campaigns", "budget_allocations"),
        {"campaigns": new_campaigns, "budget_allocations": new_budgets}, violations,
        {"outcome": outcome, "rejected": parsed.filter(F.col("reason").isNotNull())},
    )
    return change, outcome


# Reference SQL (DuckDB dialect) for the intake checks and outcomes.
_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
_NUMERAL = "'[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'"

INTAKE_CHECKED_SQL = f"""
WITH t AS (
  SELECT request_id, submitted_at, nullif(name, '') AS name, nullif(status, '') AS status,
         nullif(start_date, '') AS sd_t, nullif(end_date, '') AS ed_t,
         nullif(ramp_up_phase, '') AS ramp_t, trim(nullif(amount_allocated, ''), {_WS}) AS amt_t,
         nullif(currency, '') AS currency
  FROM campaign_intake
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(sd_t, {_ISO}) THEN try_cast(sd_t AS DATE) END AS sd,
    CASE WHEN regexp_full_match(ed_t, {_ISO}) THEN try_cast(ed_t AS DATE) END AS ed,
    lower(trim(ramp_t, {_WS})) AS ramp,
    CASE WHEN regexp_full_match(amt_t, {_NUMERAL})
         THEN round(try_cast(amt_t AS DECIMAL(38,10)), 2) END AS amount
  FROM t
)
SELECT *,
  name IS NOT NULL
  AND (status IS NULL OR status IN ('active', 'planned', 'paused', 'closed'))
  AND sd IS NOT NULL AND ed IS NOT NULL AND ed >= sd
  AND (ramp_t IS NULL OR ramp IN ('true', 'false', 't', 'f', 'yes', 'no', '1', '0'))
  AND amount IS NOT NULL AND amount >= 0 AND amount <= 9999999999.99
  AND coalesce(regexp_full_match(currency, '[A-Z]{{3}}'), false) AS ok
FROM p
"""

LOAD_CAMPAIGN_INTAKE_SQL = f"""
WITH c AS ({INTAKE_CHECKED_SQL})
SELECT request_id, ok AS accepted,
       CASE WHEN ok THEN (SELECT coalesce(max(campaign_id), 0) FROM campaigns)
            + row_number() OVER (PARTITION BY ok ORDER BY submitted_at, request_id) END
         AS campaign_id
FROM c
"""

LOAD_INTAKE_STRICT_SQL = f"""
SELECT count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT ok)::BIGINT AS rows_bad,
       count(*) FILTER (WHERE NOT ok) = 0 AS loaded
FROM ({INTAKE_CHECKED_SQL})
"""

ASSIGN_CAMPAIGN_KEYS_SQL = """
SELECT request_id,
       (SELECT coalesce(max(campaign_id), 0) FROM campaigns)
       + row_number() OVER (ORDER BY submitted_at, request_id) AS campaign_id
FROM campaign_intake
"""

INSERT_CAMPAIGNS_THROUGH_ACTIVE_VIEW_SQL = f"""
SELECT request_id, coalesce(status = 'active', false) AS accepted
FROM ({INTAKE_CHECKED_SQL}) WHERE ok
"""
