"""Staged NDJSON map exports: listing files, reading lines and labelling layers.

Staged lines have the shape ``(line_id, file_path, line_number, value)``: one
row per text line of an exported file. They come either from a table that
already holds the lines, or from the files themselves via
:func:`read_ndjson_lines`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotime.functions.geojson import materialize, parse_line

# The five map layers the exports carry.
MAP_LAYERS = ("places", "points", "railways", "roads", "waterways")
NDJSON_SUFFIX = ".ndjson"
LAYER_SEGMENT = 7


def layer_of(path_col, segment: int = LAYER_SEGMENT):
    """Layer name: segment ``segment`` (1-based) of the path split on '/', '' if absent."""
    return F.split_part(path_col, F.lit("/"), F.lit(segment))


def is_ndjson(path_col):
    """True when the path ends with '.ndjson' exactly (case-sensitive)."""
    return path_col.endswith(NDJSON_SUFFIX)


def read_ndjson_lines(spark: SparkSession, root: str, glob: str = "*.ndjson") -> DataFrame:
    """Read every text line of the files under ``root`` matching ``glob``.

    ``file_path`` comes from the scan's file metadata, which writes spaces and percent signs of
    file names as in a URL; they are turned back. Spark's text source does
    not expose a line's position, so ``line_number`` is NULL and ``line_id`` is
    a per-load unique number.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .text(root).select("value", F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("file_path")))
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"), "file_path",
        F.lit(None).cast("int").alias("line_number"), "value")


def list_staged_files(lines: DataFrame, segment: int = LAYER_SEGMENT) -> DataFrame:
    """One row per distinct file: layer label, NDJSON match and line count."""
    per_file = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("line_count"))
    return per_file.select(
        "file_path",
        layer_of(F.col("file_path"), segment).alias("layer"),
        is_ndjson(F.col("file_path")).alias("is_ndjson"),
        "line_count",
    )


def label_raw_lines(lines: DataFrame, only: Iterable[str] | None = None,
                    segment: int = LAYER_SEGMENT, keep_variant: bool = False) -> DataFrame:
    """Lines of NDJSON files with their layer and whether each holds one JSON object.

    ``only`` keeps just the named layers (exact case). With ``keep_variant`` the
    parsed VARIANT ``v`` is kept for curation, so each line is parsed once.
    """
    out = lines.filter(is_ndjson(F.col("file_path"))).withColumn(
        "layer", layer_of(F.col("file_path"), segment))
    if only is not None:
        out = out.filter(F.col("layer").isin(list(only)))
    out = materialize(out, {"v": parse_line(F.col("value"))})
    out = out.withColumn("is_object", F.col("v").isNotNull())
    cols = ["line_id", "file_path", "line_number", "layer", "is_object"]
    return out.select(*cols, *(["v", "value"] if keep_variant else []))
