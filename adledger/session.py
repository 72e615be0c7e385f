"""Where jobs put the tables they write.

A cluster names one shared folder in ``spark.checkpoint.dir``; every table a
job writes, and every lineage cut, goes under it. Nothing here falls back to a
machine-local temporary folder: a session without the setting is an error.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as set in the session."""
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        path = None
    if not path:
        path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/adledger/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, root: str) -> str:
    """The folder where ``job`` keeps what its later runs on the tables below ``root`` need.

    It is the same in every session with the same ``spark.checkpoint.dir``.
    """
    session_folder = shared_dir(spark)  # Spark appends a folder of its own for each session.
    base = spark.conf.get(CHECKPOINT_CONF, None) or session_folder.rpartition("/")[0]
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:32]
    return f"{base.rstrip('/')}/adledger/{job}/{name}"


def edition(spark: SparkSession, path: str) -> str:
    """A name for the files now at ``path``; it changes when any of them is added, replaced or removed."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    marks = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return hashlib.sha256(str(files.select(F.sum(marks)).first()[0]).encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path``; opening it lists files but runs no job."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return bool(files.columns)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new folder under the shared folder and read it back.

    This cuts the lineage like ``checkpoint()`` does, but stores the rows in a
    columnar file that later steps can prune, and it computes ``df`` once.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'stage')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
