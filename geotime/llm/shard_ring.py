"""Documents dealt over shards by a consistent-hash ring whose shards have a bounded load.

Every shard has ``POINTS`` points on a ring of ``PLACES`` places, and a text's hash gives it a
place. A document goes to the next point clockwise whose shard has room. As the rooms add up to
the number of documents, the shards' sizes differ by one document at most. Another shard takes
its share from all others, and few documents move between the old ones.

The documents in order of the ring are one long line, and each point takes the next stretch of it.
So only counts by place are needed to find all stretches; no document waits for another.
Equal texts have one place and stay together, unless a shard fills up among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from geotime.session import written


POINTS = 100
PLACES = 16_384

#: Sub-groups of a place, so that the rows of one frequent text are numbered in many tasks.
PARTS = 1_024


def _stretches(counts: DataFrame, shards: int) -> DataFrame:
    """(shard, first, end, slot): the stretches of the line that each shard takes, and its documents before.

    ``counts`` has the rows of each place: ``PLACES`` rows at most. The points are visited
    clockwise, twice: on the first visit a point is offered what lies before it, on the
    second all that is left.
    """
    points = counts.sparkSession.range(shards * POINTS).select((F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("point"))
    points = points.withColumn("place", F.pmod(F.xxhash64("shard", "point"), F.lit(PLACES)).cast("int"))
    # PLACES + points rows, however many documents there are.
    line = counts.select("place", F.col("n"), F.lit(None).cast("int").alias("shard"), F.lit(-1).cast("long").alias("point")).unionByName(
        points.withColumn("n", F.lit(0).cast("long")))
    upto = F.sum("n").over(Window.orderBy("place", "point").rowsBetween(Window.unboundedPreceding, 0))
    ring = line.withColumn("upto", upto).agg(
        F.array_sort(F.collect_list(F.when(F.col("shard").isNotNull(), F.struct("place", "point", "shard", "upto")))).alias("ring"), F.sum("n").alias("total"))
    total = F.col("total")
    start = F.struct(
        F.lit(0).cast("long").alias("at"),
        F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor(total / shards) + F.when(s < total % shards, 1).otherwise(0)).alias("room"),
        F.array().cast("array<struct<shard: int, first: long, end: long, left: long>>").alias("taken"))

    def visit(state: Column, point: Column) -> Column:
        left = F.get(state["room"], point["shard"])
        end = F.least(point["upto"], state["at"] + left)
        return F.when(end <= state["at"], state).otherwise(F.struct(
            end.alias("at"),
            F.transform(state["room"], lambda room, s: F.when(s == point["shard"], room - end + state["at"]).otherwise(room)).alias("room"),
            F.concat(state["taken"], F.array(F.struct(point["shard"].alias("shard"), state["at"].alias("first"), end.alias("end"), left.alias("left")))).alias("taken")))

    again = F.transform("ring", lambda p: p.withField("upto", total))
    size = F.floor(total / shards) + F.when(F.col("shard") < total % shards, 1).otherwise(0)
    return (ring.select("total", F.inline(F.aggregate(F.concat("ring", again), start, visit)["taken"]))
            .select("total", "shard", "first", "end", (size - F.col("left")).alias("slot")))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """The shard of every document, and its number there.

    Returns doc_id, size (UTF-8 bytes of the text), text_crc32, shard (from 0) and slot
    (from 0, without gaps). A null text is empty. Repeated rows each have a slot.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    mixed = F.xxhash64(text)
    rows = written(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(mixed, F.lit(PLACES)).cast("int").alias("place"), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part"), mixed.alias("mixed")), "ring")
    parts = rows.groupBy("place", "part").agg(F.count(F.lit(1)).alias("n"))
    places = written(parts.groupBy("place").agg(F.sum("n").alias("n")), "places")
    earlier = places.select("place", (F.sum("n").over(Window.orderBy("place")) - F.col("n")).alias("_before"))
    within = F.sum("n").over(Window.partitionBy("place").orderBy("part")) - F.col("n")
    begins = parts.withColumn("_within", within).join(F.broadcast(earlier), "place").select("place", "part", (F.col("_before") + F.col("_within")).alias("begin"))
    number = F.row_number().over(Window.partitionBy("place", "part").orderBy("mixed", "doc_id", "text_crc32")) - 1
    line = rows.withColumn("number", number).join(begins, ["place", "part"]).withColumn("at", F.col("begin") + F.col("number"))

    # The stretches are looked up by equal units of the line: two for each place or point, at most.
    stretches = written(_stretches(places, shards), "stretches")
    width = F.floor(F.col("total") / PLACES) + 1
    units = stretches.withColumn("unit", F.explode(F.sequence(F.floor(F.col("first") / width), F.floor((F.col("end") - 1) / width))))
    total = places.agg(F.sum("n").alias("total"))
    return (line.crossJoin(F.broadcast(total)).withColumn("unit", F.floor(F.col("at") / width)).drop("total")
            .join(F.broadcast(units.drop("total")), "unit").where("at >= first and at < end")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("at") - F.col("first")).alias("slot")))
