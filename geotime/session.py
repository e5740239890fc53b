"""Session helpers: table loading and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage; it is read from the session.
    Only when the session names none (local runs, tests) is a fresh local
    folder created and registered.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        conf_dir = tempfile.mkdtemp(prefix="geotime-")
        sc.setCheckpointDir(conf_dir)
    return conf_dir


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused sub-folder of the shared folder for one run's tables."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Cuts the lineage, survives the loss of executors, and gives Spark the
    table's true size, from which it chooses between broadcast and shuffle.
    """
    spark = df.sparkSession
    path = os.path.join(new_work_dir(spark, label), "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
