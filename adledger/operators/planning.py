"""Campaign decisions that change the stored tables: pausing overspent ones and planning a new year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.operators.changes import Change, check_rows, update_listed
from adledger.operators.keys import assign_keys, current_max
from adledger.operators.rules import RuleSet
from adledger.operators.spend import overspent_campaigns
from adledger.schema import FOREIGN_KEYS, PRIMARY_KEYS, Dataset
from adledger.session import stage


def pause_overspent_campaigns(ds: Dataset, as_of: dt.date | str = "2026-01-01",
                              rules: RuleSet | None = None) -> Change:
    """Pause active campaigns whose spend up to ``as_of`` is above their budget.

    ``details['overspent']`` lists them with budget, spend and the day the budget ran out. A paused
    campaign is no longer active, so a second run for the same date finds none.
    """
    overspent = stage(overspent_campaigns(ds, as_of), "overspent")
    change = update_listed(ds, "campaigns", overspent, {"status": F.lit("paused")}, rules,
                           name="pause_overspent_campaigns")
    change.details["overspent"] = overspent
    return change


def _highest(ds: Dataset, table: str) -> int:
    """The largest key of ``table`` that it or any row referring to it holds."""
    referring = [current_max(ds[fk.child], fk.column) for fk in FOREIGN_KEYS if fk.parent == table]
    return max(current_max(ds[table], PRIMARY_KEYS[table]), *referring)


def plan_next_year(ds: Dataset, year: int = 2025, days: int = 364, rules: RuleSet | None = None) -> Change:
    """Copy the campaigns that start in ``year``, with budgets and placements, ``days`` later.

    Copies get status 'planned' and new keys above every key in use, also above those that only
    orphaned rows still name, so that no old result falls to a new placement. A campaign with any
    copied row that breaks a rule is left out whole: ``details['refused']`` holds it with the
    first rule broken, and ``details['copies']`` every source campaign with its new key.
    """
    def later(column: str):
        return F.date_add(column, days).alias(column)

    chosen = ds["campaigns"].where(F.year("start_date") == year).withColumnRenamed("campaign_id", "source_campaign_id")
    keyed = stage(assign_keys(chosen, "campaign_id", ["source_campaign_id"], _highest(ds, "campaigns")), "campaigns")
    copies = keyed.select("source_campaign_id", "campaign_id")

    def of_copies(table: str) -> DataFrame:
        rows = ds[table].withColumnRenamed("campaign_id", "source_campaign_id")
        return rows.join(copies, "source_campaign_id").drop("source_campaign_id")

    flights = of_copies("placements").withColumnRenamed("placement_id", "source_placement_id")
    placements = assign_keys(flights, "placement_id", ["source_placement_id"], _highest(ds, "placements"))
    moved = {"start_date": later("start_date"), "end_date": later("end_date"), "status": F.lit("planned").alias("status")}
    rows = {
        "campaigns": keyed.select(*[moved.get(c, c) for c in ds["campaigns"].columns]),
        "placements": stage(placements.withColumns(
            {c: F.date_add(c, days) for c in ("flight_start", "flight_end")}
        ).select(ds["placements"].columns), "placements"),
        "budget_allocations": of_copies("budget_allocations").select(ds["budget_allocations"].columns),
    }

    def with_rows(added: dict[str, DataFrame]) -> Dataset:
        return ds.replace(**{table: ds[table].unionByName(new) for table, new in added.items()})

    tried = with_rows(rows)
    broken = [check_rows(ds, tried, table, new, rules) for table, new in rows.items()]
    # A breach names its row by key; a placement's breach counts for its campaign.
    owner = rows["placements"].select(F.col("placement_id").alias("row_key"), "campaign_id")
    of_placements = broken[1].join(owner, "row_key").withColumn("row_key", F.col("campaign_id")).drop("campaign_id")
    breaches = broken[0].unionByName(broken[2]).unionByName(of_placements)
    first = breaches.groupBy(F.col("row_key").alias("campaign_id")).agg(
        F.min_by(F.struct("table_name", "rule"), "precedence").alias("first")
    )
    refused = stage(copies.join(first, "campaign_id").select("campaign_id", "source_campaign_id", "first.*"), "refused")
    kept = {table: new.join(refused.select("campaign_id"), "campaign_id", "left_anti") for table, new in rows.items()}
    return Change("plan_next_year", ds, with_rows(kept), tuple(kept), kept, breaches.limit(0),
                  {"refused": refused.drop("campaign_id"), "copies": copies})


def planned_copies(change: Change) -> DataFrame:
    """Per source campaign of ``plan_next_year``: whether it was copied, and its copy as written."""
    new = change.affected
    flights = new["placements"].groupBy("campaign_id").agg(F.count("*").alias("n"))
    written = (
        new["campaigns"].select("campaign_id", "start_date", "end_date")
        .join(new["budget_allocations"].select("campaign_id", "amount_allocated"), "campaign_id", "left")
        .join(flights, "campaign_id", "left")
        .select("*", F.coalesce("n", F.lit(0)).cast("bigint").alias("placements"), F.lit(True).alias("written"))
    )
    copied = F.col("written").isNotNull()
    return change.details["copies"].join(written, "campaign_id", "left").select(
        "source_campaign_id", copied.alias("copied"), F.when(copied, F.col("campaign_id")).alias("campaign_id"),
        "start_date", "end_date", "amount_allocated", "placements",
    )
