"""Reading and writing the dataset as Parquet, one folder per table.

Tables are always read with their declared schema, so a file that drifted in
type fails loudly instead of being inferred into something else.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from adledger.schema import SCHEMAS, STORED_TABLES, Dataset
from adledger.session import path_exists, shared_dir

#: Folders beside a change's tables that mark where its write began and that it is whole.
STARTED, COMMITTED = "_started", "_committed"


class UnfinishedWrite(Exception):
    """The folder holds tables of a change that was cut short."""


def table_path(root: str, name: str) -> str:
    """Path of a table below ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def load_dataset(
    spark: SparkSession, root: str, tables: Iterable[str] = STORED_TABLES
) -> Dataset:
    """Lazily open the named tables below ``root``; those of a change only if it was written whole."""
    folder = root.rstrip("/")
    if path_exists(spark, f"{folder}/{STARTED}") and not path_exists(spark, f"{folder}/{COMMITTED}"):
        raise UnfinishedWrite(folder)
    return Dataset({name: read_table(spark, root, name) for name in tables})


def write_dataset(dataset: Dataset, root: str, tables: Iterable[str] | None = None) -> str:
    """Write tables as Parquet below ``root`` (a new folder), parents first."""
    names = [t for t in (tables or dataset.keys())]
    order = [t for t in STORED_TABLES if t in names] + [t for t in names if t not in STORED_TABLES]
    for name in order:
        dataset[name].write.mode("errorifexists").parquet(table_path(root, name))
    return root


def create_tables(spark: SparkSession, database: str, root: str,
                  tables: Iterable[str] = STORED_TABLES, location: str | None = None) -> list[str]:
    """Declare the tables below ``root`` in the catalog with their declared schema.

    Each becomes an external Parquet table ``database.name`` over its folder,
    so SQL can scan it by name; the data itself is not copied. The database
    itself lives at ``location``, by default under the session's shared folder.
    """
    where = location or f"{shared_dir(spark)}/adledger/catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{where}'")
    created = []
    for name in tables:
        full = f"{database}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.catalog.createTable(full, path=table_path(root, name), source="parquet",
                                  schema=SCHEMAS[name])
        created.append(full)
    return created
