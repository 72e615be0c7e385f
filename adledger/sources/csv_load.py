"""Strict bulk load of a headed CSV file into one stored table.

Columns match by position, every value must fit its declared type, and one
bad row fails the whole load: nothing is returned for writing until every
row has passed. An unquoted empty field is NULL, a quoted ``""`` is empty
text, and quoted fields may span lines. Type checks are column expressions
run by the executors; only the first failing row reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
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

from adledger.functions.text import (
    int_value,
    money_value,
    strict_date,
    trim_ascii,
)
from adledger.operators.changes import insert_rows
from adledger.operators.rules import DEFAULT_RULES, RuleSet
from adledger.schema import PRIMARY_KEYS, SCHEMAS, STORED_TABLES, Dataset
from adledger.session import stage
from adledger.sources.tables import load_dataset, write_dataset

# A NUL byte never occurs in the text, so only unquoted empty fields read as NULL.
NO_NULL_TEXT = "\u0000"

# Column that marks records with too few or too many fields.
MISFIT = "_misfit"

# Fixed-width text columns and their width.
CHAR_WIDTH = {("budget_allocations", "currency"): 3}

TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Spellings of true and false accepted for boolean columns, in any case, around blanks.
TRUE_WORDS = ("t", "true", "y", "yes", "on", "1")
FALSE_WORDS = ("f", "false", "n", "no", "off", "0")


class LoadRefused(Exception):
    def __init__(self, table: str, column: str, row_key):
        super().__init__(f"{table}: value in column {column} of row {row_key} does not fit")
        self.table = table
        self.column = column
        self.row_key = row_key


def read_csv_text(spark: SparkSession, table: str, path: str | list[str], quoted_newlines: bool = True) -> DataFrame:
    """Every field as text, named by the table's declared columns in order.

    ``MISFIT`` holds the whole record where it has too few or too many fields, else NULL.
    """
    names = [*SCHEMAS[table].fieldNames(), MISFIT]
    text_schema = StructType([StructField(n, StringType(), True) for n in names])
    return (
        spark.read.schema(text_schema)
        .options(header="true", escape='"', multiLine=quoted_newlines, nullValue=NO_NULL_TEXT,
                 mode="PERMISSIVE", columnNameOfCorruptRecord=MISFIT,
                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(path)
    )


def _flag(text: Column) -> Column:
    t = F.lower(trim_ascii(text))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def typed_from_text(raw: DataFrame, table: str) -> DataFrame:
    """Typed columns plus ``_bad``, the first column whose text does not fit (else NULL)."""
    values: list[Column] = []
    for field in SCHEMAS[table].fields:
        name, dtype, text = field.name, field.dataType, F.col(field.name)
        if isinstance(dtype, DecimalType):
            value = money_value(trim_ascii(text))
        elif isinstance(dtype, (LongType, IntegerType)):
            value = int_value(text, allow_sign=True, dtype=dtype.simpleString())
        elif isinstance(dtype, DateType):
            value = strict_date(trim_ascii(text))
        elif isinstance(dtype, TimestampNTZType):
            t = trim_ascii(text)
            value = F.when(t.rlike(TIMESTAMP_TEXT),
                           F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]"))
                           .cast(TimestampNTZType()))
        elif isinstance(dtype, BooleanType):
            value = _flag(text)
        else:
            width = CHAR_WIDTH.get((table, name))
            value = text if width is None else F.when(F.length(text) <= width, text)
        values.append(value.alias(name))
    names = SCHEMAS[table].fieldNames()
    # Values are a step of their own, so that each is computed once and not again for its check.
    typed = raw.select(*values, *[F.col(c).isNotNull().alias(f"_given_{c}") for c in names], MISFIT)
    bad = F.coalesce(
        F.when(F.col(MISFIT).isNotNull(), F.lit("number of fields")),
        *[F.when(F.col(f"_given_{c}") & F.col(c).isNull(), F.lit(c)) for c in names],
    )
    return typed.select(*names, bad.alias("_bad"))


def load_csv(spark: SparkSession, table: str, path: str | list[str], quoted_newlines: bool = True) -> DataFrame:
    """Read a headed CSV into ``table``'s types; any value or row length that does not fit fails the load.

    A file whose quoted fields never span lines can be read with ``quoted_newlines`` off, which
    lets Spark split it over many tasks. The typed rows are stored once, so that the
    checks read only the columns they need and the caller writes the rows that were checked. Keys and rules are checked by the insert that
    follows (see ``changes.insert_rows``).
    """
    typed = stage(typed_from_text(read_csv_text(spark, table, path, quoted_newlines), table), table)
    key = PRIMARY_KEYS.get(table)
    first = typed.filter(F.col("_bad").isNotNull()).limit(1).collect()
    if first:
        raise LoadRefused(table, first[0]["_bad"], first[0][key] if key else None)
    return typed.drop("_bad")


#: The rules that a first load enforces: allowed values and the order of flight dates.
FIRST_LOAD_RULES = RuleSet(tuple(r for r in DEFAULT_RULES.rules if r.enum_column or r.name == "flight_dates"))


def load_file(spark: SparkSession, table: str, path: str | list[str], loaded: Dataset,
              rules: RuleSet = FIRST_LOAD_RULES) -> tuple[DataFrame | None, str | None]:
    """The rows of one file for an empty ``table``, or None and what the first bad row breaks.

    Besides types and row lengths, it checks NOT NULL columns, repeated keys and placement-days,
    ``rules``, and references to the tables in ``loaded``. Tables that aren't there count as empty.
    Nothing is written. ``path`` may be a folder, or a list of files that together are one table.
    """
    # Only texts can hold line breaks; files of other tables can be split over many tasks.
    texts = any(isinstance(f.dataType, StringType) for f in SCHEMAS[table].fields)
    try:
        rows = load_csv(spark, table, path, quoted_newlines=texts)
    except LoadRefused as refused:
        return None, refused.column
    # The limit tells Spark that the tables are empty, so it leaves out the comparisons with them.
    empty = {t: spark.createDataFrame([], SCHEMAS[t]).limit(0) for t in STORED_TABLES}
    rejected = insert_rows(Dataset(empty | dict(loaded) | {table: empty[table]}), table, rows, rules=rules).rejection()
    return (rows, None) if rejected is None else (None, rejected[0])


def load_files(spark: SparkSession, files: Mapping[str, str | list[str]], root: str,
               rules: RuleSet = FIRST_LOAD_RULES) -> dict[str, str | None]:
    """Load CSV files into empty tables below ``root``, parents first, each whole or not at all.

    Returns for each table what the first bad row breaks, None where the file was loaded. A
    file that fails leaves no rows, so files that refer to its rows fail after it.
    """
    broken: dict[str, str | None] = {}
    for table in [t for t in STORED_TABLES if t in files]:
        done = load_dataset(spark, root, [t for t, reason in broken.items() if reason is None])
        rows, broken[table] = load_file(spark, table, files[table], done, rules)
        if rows is not None:
            write_dataset(Dataset({table: rows}), root)
    return broken
