"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import re

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sub-groups that one hot key is dealt over.
SALTS = 64


def with_group_totals(rows: DataFrame, key: str, salt_from: Column, totals: dict[str, tuple[Column, Column]]) -> DataFrame:
    """``rows`` with totals over all rows that share ``key`` (never null).

    ``totals`` maps an output name to (aggregate of rows, aggregate that merges
    partial values, reading the column of the output name). Rows of a key are
    dealt over ``SALTS`` sub-groups by ``salt_from``, and the total is copied only
    to the sub-groups that exist, so one huge group never meets in one task.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_from), F.lit(SALTS)).cast("int"))
    partial = salted.groupBy(key, "_salt").agg(*[part.alias(name) for name, (part, _) in totals.items()])
    whole = partial.groupBy(key).agg(*[merge.alias(name) for name, (_, merge) in totals.items()],
                                     F.collect_set("_salt").alias("_salts"))
    spread = whole.withColumn("_salt", F.explode("_salts")).drop("_salts")
    return salted.join(spread, [key, "_salt"]).drop("_salt")


def hashed_share(ids: Column, share: float) -> Column:
    """True for about ``share`` of all ids, chosen by their hash: the same ones whatever the partitions."""
    return F.xxhash64(ids) < F.lit(min(int((min(share, 1.0) * 2 - 1) * 2**63), 2**63 - 1))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """The file system that holds the folder ``uri``, and the folder's path there; made if missing."""
    # Hadoop writes a local folder as file:/folder, with spaces as they are.
    uri = re.sub(r"^file:/+", "/", uri)
    fs, path = FileSystem.from_uri(uri if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", uri) else os.path.abspath(uri))
    fs.create_dir(path, recursive=True)
    return fs, path
