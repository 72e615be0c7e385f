"""Checked bulk changes: inserts, updates and cascading deletes.

A change is a pure transformation. It returns a ``Change`` holding the new
dataset, the rows it touches per table and every rule the touched rows break.
Nothing is written until ``apply``, which refuses the whole change when any
violation exists; ``dry_run`` only counts. Predicates act only where they are
true (NULL leaves a row alone), every assignment sees the old values, and all
row rules, including those added without validation, are checked on the
touched rows only. Rules are reported in this order: type, NOT NULL, row
checks, uniqueness, the view's check, foreign keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators.keys import assign_keys, current_max
from adledger.operators.rules import DEFAULT_RULES, RuleSet, stored_rules
from adledger.operators.views import View
from adledger.schema import (
    DEFAULTS,
    NOT_NULL,
    PRIMARY_KEYS,
    SCHEMAS,
    STORED_TABLES,
    Dataset,
    children_of,
    parents_of,
)
from adledger.sources.tables import COMMITTED, STARTED, load_dataset, write_dataset

# Precedence of rule kinds when a row breaks several.
TYPE, NOT_NULL_RANK, CHECK, UNIQUE, VIEW, FOREIGN = 0, 10, 20, 60, 70, 80

VIOLATION_SCHEMA = "table_name string, rule string, row_key bigint, precedence int"


class ChangeRejected(Exception):
    """Raised by ``Change.apply`` when a touched row breaks a rule."""

    def __init__(self, change: str, rule: str, table: str, row_key):
        super().__init__(f"{change}: row {row_key} of {table} breaks {rule}")
        self.rule = rule
        self.table = table
        self.row_key = row_key


def open_dataset(spark: SparkSession, root: str, tables: Collection[str] = STORED_TABLES) -> Dataset:
    """The named tables below ``root``, together with the rules added to them so far."""
    return Dataset(load_dataset(spark, root, tables), stored_rules(spark, root))


def _true(predicate: Column) -> Column:
    """True only where ``predicate`` is true; NULL counts as false."""
    return F.coalesce(predicate, F.lit(False))


def _violation(rows: DataFrame, table: str, rule: str, precedence: int,
               key: str | None = None) -> DataFrame:
    key = key or PRIMARY_KEYS[table]
    return rows.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.col(key).cast("bigint").alias("row_key"),
        F.lit(precedence).alias("precedence"),
    )


def _union(frames: list[DataFrame], spark: SparkSession) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def _repeated(table: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Those ``rows`` whose ``key`` occurs more than once in ``table``, which holds them too."""
    touched = table.select(*key).join(rows.select(*key).distinct(), key, "left_semi")
    twice = touched.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return rows.join(twice, key, "left_semi")


def _taken(stored: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Those new ``rows`` whose ``key`` another of them or a ``stored`` row has too."""
    twice = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    met = stored.select(*key).join(rows.select(*key), key, "left_semi")
    return rows.join(twice.unionByName(met), key, "left_semi")


def _same_days(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``table`` between the first and the last day of ``rows``, so that a scan can skip files by date."""
    first, last = rows.agg(F.min("stat_date"), F.max("stat_date")).first()
    return table.where(F.col("stat_date").between(F.lit(first), F.lit(last)))


def _orphans(before: Dataset, after: Dataset, table: str) -> list[DataFrame]:
    """Violations of child rows whose parent key ``table`` held before but no longer does."""
    parts = []
    for fk in children_of(table):
        gone = before[table].select(fk.parent_key).join(after[table], fk.parent_key, "left_anti")
        children = after[fk.child].join(gone.toDF(fk.column), fk.column, "left_semi")
        parts.append(_violation(children, fk.child, "foreign_key", FOREIGN))
    return parts


def check_rows(
    before: Dataset,
    after: Dataset,
    table: str,
    rows: DataFrame,
    rules: RuleSet | None = None,
    view: View | None = None,
    assigned: Collection[str] | None = None,
) -> DataFrame:
    """Every rule that the touched ``rows`` of ``table`` break in ``after``.

    ``assigned`` names the columns an update sets; None means that the rows are new.
    ``rules`` are by default those that ``before`` was opened with.
    """
    rules = rules or before.rules or DEFAULT_RULES
    spark = rows.sparkSession
    key = PRIMARY_KEYS[table]
    parts = []
    for c in NOT_NULL[table]:
        parts.append(_violation(rows.filter(F.col(c).isNull()), table, "not_null", NOT_NULL_RANK))
    for i, rule in enumerate(rules.for_table(table)):
        parts.append(_violation(rows.filter(rule.broken()), table, rule.name, CHECK + i))
    # New rows are compared with the stored ones; updated rows are among the stored ones.
    repeated, held = (_taken, before[table]) if assigned is None else (_repeated, after[table])
    if assigned is None or key in assigned:
        parts.append(_violation(repeated(held, rows, [key]), table, "primary_key", UNIQUE))
    day = ["placement_id", "stat_date"]
    if table == "performance_metrics" and (assigned is None or set(day) & set(assigned)):
        parts.append(_violation(repeated(_same_days(held, rows), rows, day), table, "unique_placement_day", UNIQUE + 1))
    if assigned is not None and key in assigned:
        parts += _orphans(before, after, table)
    if view is not None:
        parts.append(_violation(rows.filter(~view.shows()), table, "view_check", VIEW))
    for fk in parents_of(table):
        if assigned is None or fk.column in assigned:
            parent_keys = after[fk.parent].select(F.col(fk.parent_key).alias(fk.column))
            missing = rows.filter(F.col(fk.column).isNotNull()).join(
                parent_keys, fk.column, "left_anti"
            )
            parts.append(_violation(missing, table, "foreign_key", FOREIGN))
    return _union(parts, spark)


def first_violations(violations: DataFrame) -> DataFrame:
    """The first rule each row breaks: (table_name, row_key, rule)."""
    return violations.groupBy("table_name", "row_key").agg(
        F.min_by("rule", "precedence").alias("rule")
    )


@dataclass
class Change:
    """The outcome of a change, not yet written.

    ``affected`` holds the matched, inserted or removed rows per table (what a
    dry run counts; cascaded rows are listed under their own table).
    ``rewrites`` names the tables whose new contents must be written, and
    ``cascaded`` those of them that only lose rows of removed parents.
    """

    name: str
    before: Dataset
    after: Dataset
    rewrites: tuple[str, ...]
    affected: dict[str, DataFrame]
    violations: DataFrame
    details: dict[str, DataFrame] = field(default_factory=dict)
    cascaded: tuple[str, ...] = ()

    def dry_run(self) -> DataFrame:
        """Rows each table would see touched, one row per table; writes nothing."""
        spark = self.violations.sparkSession
        counts = [
            df.agg(F.count(F.lit(1)).alias("rows_affected")).select(
                F.lit(t).alias("table_name"), "rows_affected"
            )
            for t, df in self.affected.items()
        ]
        if not counts:
            return spark.createDataFrame([], "table_name string, rows_affected bigint")
        out = counts[0]
        for df in counts[1:]:
            out = out.unionByName(df)
        return out

    def rejection(self) -> tuple[str, str, object] | None:
        """The first violation as (rule, table, key), or None; reads at most one row."""
        row = self.violations.orderBy("precedence", "table_name", "row_key").limit(1).collect()
        if not row:
            return None
        return row[0]["rule"], row[0]["table_name"], row[0]["row_key"]

    def apply(self, root: str) -> Dataset:
        """Write the rewritten tables under ``root`` (a new folder), all or nothing.

        Every violation is checked before anything is written. Tables that would
        only lose dependants but lose none are left out. Tables are written parents first, between
        a start and a commit marker, and ``load_dataset`` refuses a folder that lacks the second.
        """
        rejected = self.rejection()
        if rejected is not None:
            raise ChangeRejected(self.name, *rejected)
        changed = tuple(
            t for t in self.rewrites if t not in self.cascaded or not self.affected[t].isEmpty()
        )
        tables = Dataset({t: self.after[t] for t in changed})
        spark = self.violations.sparkSession
        mark = spark.createDataFrame([(self.name, ",".join(changed))], "change string, tables string").coalesce(1)
        mark.write.mode("errorifexists").json(f"{root.rstrip('/')}/{STARTED}")
        write_dataset(tables, root)
        mark.write.mode("errorifexists").json(f"{root.rstrip('/')}/{COMMITTED}")
        written = load_dataset(spark, root, changed)
        same = {t: self.before[t] for t in self.rewrites if t not in changed}
        return self.after.replace(**same, **{t: written[t] for t in changed})


def _with_defaults(table: str, rows: DataFrame, now: dt.datetime | None) -> DataFrame:
    """Fill columns the rows omit with their defaults, or NULL; given NULLs stay NULL."""
    schema = SCHEMAS[table]
    defaults = DEFAULTS.get(table, {})
    present = set(rows.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            value = defaults[f.name]
            if value == "now":
                if now is None:
                    raise ValueError(f"{table}.{f.name} defaults to now; pass now")
                value = now
            cols.append(F.lit(value).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def insert_rows(
    ds: Dataset,
    table: str,
    rows: DataFrame,
    now: dt.datetime | None = None,
    order_by: list[str] | None = None,
    rules: RuleSet | None = None,
    view: View | None = None,
    name: str = "insert",
    keep: list[str] | None = None,
) -> Change:
    """Append rows, filling omitted columns and generating omitted keys.

    Keys are assigned above the stored maximum in ``order_by`` order. Columns
    named in ``keep`` ride along in ``details['inserted']`` (for example the
    caller's link column) but are not stored.
    """
    key = PRIMARY_KEYS[table]
    keep = keep or []
    if key not in rows.columns:
        base = current_max(ds[table], key)
        rows = assign_keys(rows, key, order_by or keep or rows.columns, base)
    full = _with_defaults(table, rows, now)
    inserted = rows.select(*[F.col(c) for c in keep], key).join(full, key) if keep else full
    after = ds.replace(**{table: ds[table].unionByName(full)})
    violations = check_rows(ds, after, table, full, rules, view)
    return Change(name, ds, after, (table,), {table: full}, violations, {"inserted": inserted})


def insert_with_children(
    ds: Dataset,
    parent_table: str,
    parents: DataFrame,
    child_table: str,
    children: DataFrame,
    link: str,
    order_by: list[str],
    now: dt.datetime | None = None,
    rules: RuleSet | None = None,
    view: View | None = None,
) -> Change:
    """Insert parents with new keys and give each child its parent's new key.

    ``link`` is a caller's column present in both frames that pairs children
    with parents; it is not stored. Parents and children are checked together
    and written together, or not at all.
    """
    key = PRIMARY_KEYS[parent_table]
    base = current_max(ds[parent_table], key)
    keyed = assign_keys(parents, key, order_by, base)
    parent_change = insert_rows(ds, parent_table, keyed.drop(link), now, rules=rules, view=view,
                                name=f"insert into {parent_table}")
    fk = next(fk for fk in parents_of(child_table) if fk.parent == parent_table)
    linked = children.join(
        keyed.select(link, F.col(key).alias(fk.column)), link
    ).drop(link)
    child_change = insert_rows(parent_change.after, child_table, linked, now, order_by=None,
                               rules=rules, name=f"insert into {child_table}")
    violations = parent_change.violations.unionByName(child_change.violations)
    return Change(
        f"insert into {parent_table} with {child_table}",
        ds,
        child_change.after,
        (parent_table, child_table),
        {parent_table: parent_change.affected[parent_table],
         child_table: child_change.affected[child_table]},
        violations,
    )


def update_where(
    ds: Dataset,
    table: str,
    predicate: Column,
    assignments: Mapping[str, Column],
    rules: RuleSet | None = None,
    view: View | None = None,
    name: str = "update",
) -> Change:
    """Set columns on rows where ``predicate`` is true; through a view, on shown rows only.

    ``details['flagged']`` is the new table with a ``changed`` column marking
    the matched rows (matched even where a value stays the same).
    """
    match = _true(predicate)
    if view is not None:
        match = view.shows() & match
    return _update(ds, table, ds[table].withColumn("_matched", match), assignments, rules, view, name)


def update_listed(ds: Dataset, table: str, keys: DataFrame, assignments: Mapping[str, Column],
                  rules: RuleSet | None = None, name: str = "update") -> Change:
    """Set columns on the rows whose primary key is among ``keys``; otherwise like ``update_where``."""
    key = PRIMARY_KEYS[table]
    listed = keys.select(key).distinct().withColumn("_matched", F.lit(True))
    flagged = ds[table].join(listed, key, "left").withColumn("_matched", _true(F.col("_matched")))
    return _update(ds, table, flagged, assignments, rules, None, name)


def _update(ds: Dataset, table: str, flagged: DataFrame, assignments: Mapping[str, Column],
            rules: RuleSet | None, view: View | None, name: str) -> Change:
    cols = [
        (F.when(F.col("_matched"), assignments[c]).otherwise(F.col(c)) if c in assignments
         else F.col(c)).alias(c)
        for c in ds[table].columns
    ]
    new_flagged = flagged.select(*cols, F.col("_matched"))
    new_table = new_flagged.drop("_matched")
    touched = new_flagged.filter("_matched").drop("_matched")
    after = ds.replace(**{table: new_table})
    violations = check_rows(ds, after, table, touched, rules, view, assigned=assignments)
    details = {"flagged": new_flagged.withColumnRenamed("_matched", "changed")}
    return Change(name, ds, after, (table,), {table: touched}, violations, details)


def delete_rows(ds: Dataset, table: str, kept: DataFrame, removed: DataFrame,
                name: str = "delete") -> Change:
    """Remove ``removed`` from ``table`` (``kept`` is the rest) and all dependants.

    Dependants follow every foreign key down, parents first: a child row goes
    when its reference names a removed parent key. Each step is a semi-join
    for the removed rows and an anti-join for the kept ones, so no step pairs
    rows within a group and hot parents are split by adaptive execution.
    """
    spark = kept.sparkSession
    new_tables = {table: kept}
    removed_rows = {table: removed}
    for child in STORED_TABLES:
        fks = [fk for fk in parents_of(child) if fk.parent in removed_rows]
        if not fks or child == table:
            continue
        keep_child = ds[child]
        gone = []
        for fk in fks:
            parent_keys = removed_rows[fk.parent].select(F.col(fk.parent_key).alias(fk.column))
            gone.append(keep_child.join(parent_keys, fk.column, "left_semi"))
            keep_child = keep_child.join(parent_keys, fk.column, "left_anti")
        out = gone[0]
        for g in gone[1:]:
            out = out.unionByName(g)
        new_tables[child] = keep_child
        removed_rows[child] = out
    after = ds.replace(**new_tables)
    affected = {t: removed_rows.get(t, ds[t].limit(0)) for t in STORED_TABLES}
    rewrites = tuple(t for t in STORED_TABLES if t in new_tables)
    empty = spark.createDataFrame([], VIOLATION_SCHEMA)
    cascaded = tuple(t for t in rewrites if t != table)
    return Change(name, ds, after, rewrites, affected, empty, {"removed": removed}, cascaded)


def delete_cascade(ds: Dataset, table: str, predicate: Column, view: View | None = None,
                   name: str = "delete") -> Change:
    """Delete rows where ``predicate`` is true (through a view: shown rows only), with cascades."""
    match = _true(predicate)
    if view is not None:
        match = view.shows() & match
    rows = ds[table]
    return delete_rows(ds, table, rows.filter(~match), rows.filter(match), name)


def insert_through_view(ds: Dataset, view: View, rows: DataFrame, now: dt.datetime | None = None,
                        order_by: list[str] | None = None, rules: RuleSet | None = None,
                        keep: list[str] | None = None) -> Change:
    """Insert into the view's table; rows the view would not show are refused."""
    return insert_rows(ds, view.table, rows, now, order_by, rules, view=view,
                       name=f"insert into {view.name}", keep=keep)


def update_through_view(ds: Dataset, view: View, predicate: Column,
                        assignments: Mapping[str, Column],
                        rules: RuleSet | None = None) -> Change:
    """Update rows the view shows; an update that moves a row out of the view is refused."""
    return update_where(ds, view.table, predicate, assignments, rules, view=view,
                        name=f"update {view.name}")


def delete_through_view(ds: Dataset, view: View, predicate: Column) -> Change:
    """Delete rows the view shows, with cascades; matching nothing is not an error."""
    return delete_cascade(ds, view.table, predicate, view=view, name=f"delete from {view.name}")
