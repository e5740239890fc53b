"""Case-insensitive place-name search for a table of search terms.

Matching is ``lower(name) LIKE '%' || lower(term) || '%'`` with ``%`` and ``_``
in the term acting as wildcards and backslash as an ordinary character. To
avoid testing every term against every name, names are indexed by their
distinct lower-case n-grams (n = 1, 2, 3, plus one catch-all key). Each term
is keyed by an n-gram of its longest wildcard-free fragment: any name that
matches must contain that fragment, hence that n-gram. Of the fragment's n-grams,
the one that the fewest names hold is taken. The equi-join on the
key yields the candidates, and the exact pattern filters them. Terms are
answered once per distinct lower-case text and joined back to the requests.
The ten best matches of a term are found in two stages, so an empty term,
which matches every name, never ranks all places in one task. Common n-grams, which
most names hold, are dealt over ``SALTS`` join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotime.operators.ranking import top_k_per_group
from geotime.session import written

MAX_GRAM = 3

#: Join keys that the names of one n-gram are dealt over.
SALTS = 16


def _gram_at(lname, n):
    """One-argument lambda for ``transform``: the n-gram starting at position i."""
    return lambda i: F.substring(lname, i, n)


def _name_grams(lname):
    """The distinct 1-, 2- and 3-grams, plus the empty text."""
    grams = [F.array(F.lit(""))]
    for n in range(1, MAX_GRAM + 1):
        starts = F.when(F.length(lname) >= n, F.sequence(F.lit(1), F.length(lname) - n + 1)).otherwise(
            F.array().cast("array<int>"))
        grams.append(F.transform(starts, _gram_at(lname, n)))
    return F.array_distinct(F.flatten(F.array(*grams)))


def _term_grams(lterm, literal: bool):
    """The possible index keys of a lower-case term: the distinct n-grams of its longest literal fragment."""
    frags = F.array(lterm) if literal else F.split(lterm, "[%_]")
    longest = F.aggregate(frags, F.lit(""), lambda acc, f: F.when(F.length(f) > F.length(acc), f).otherwise(acc))
    n = F.least(F.length(longest), F.lit(MAX_GRAM))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(longest) - n + 1), _gram_at(longest, n)))


def _rarest_keys(terms: DataFrame, index: DataFrame, literal: bool) -> DataFrame:
    """``lterm, _key``: each term's n-gram that the fewest names hold.

    A term is left out if one of its n-grams is in no name, as nothing can match it.
    The joins of terms are merge joins: a few bytes of requests become many rows here,
    too many to be gathered and broadcast.
    """
    names = index.groupBy("_key").agg(F.count(F.lit(1)).alias("_names"))
    grams = terms.withColumn("_key", F.explode(_term_grams(F.col("lterm"), literal)))
    rarity = F.struct(F.coalesce(F.col("_names"), F.lit(0)).alias("names"), F.col("_key").alias("key"))
    rarest = grams.hint("merge").join(names, "_key", "left").groupBy("lterm").agg(F.min(rarity).alias("_rarest"))
    return rarest.where("_rarest.names > 0").select("lterm", F.col("_rarest.key").alias("_key"))


def _like_pattern(lterm, prefix: bool):
    """LIKE pattern with backslash made literal (Spark's LIKE escapes with backslash)."""
    body = F.regexp_replace(lterm, r"\\", r"\\\\")
    return F.concat(F.lit("" if prefix else "%"), body, F.lit("%"))


def search_by_name(requests: DataFrame, places: DataFrame, limit: int = 10, literal: bool = False) -> DataFrame:
    """Up to ``limit`` places per search request: exact, then prefix, then substring matches.

    ``requests``: ``request_id, term`` (NULL terms are skipped). ``places``:
    ``line_id, osm_id, name, type, longitude, latitude`` (NULL names skipped).
    Per request, ordered by ``match_priority``, then ``name`` in binary order,
    then ``line_id``; ``rank`` is 1..limit. With ``literal``, ``%`` and ``_`` in a
    term match only themselves. Places are written once, as they are read twice.
    """
    req = requests.filter(F.col("term").isNotNull()).withColumn("lterm", F.lower("term"))
    named = written(places.filter(F.col("name").isNotNull()), "named-places")
    index = named.select("*", F.explode(_name_grams(F.lower("name"))).alias("_key"))
    terms = _rarest_keys(req.select("lterm").distinct(), index, literal).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))

    dealt = index.withColumn("_salt", F.pmod(F.xxhash64("line_id"), F.lit(SALTS)).cast("int"))
    # Each row of the index holds its whole place, so candidates are tested as they are joined and most are never shuffled.
    # The terms stand on the right, as a merge join holds the right side's rows of one key in memory.
    cand = dealt.hint("merge").join(terms, ["_key", "_salt"], "inner").drop("_key", "_salt").withColumn("lname", F.lower("name"))
    has_wild = F.lit(False) if literal else F.col("lterm").rlike("[%_]")
    contains = F.when(has_wild, F.like(F.col("lname"), _like_pattern(F.col("lterm"), prefix=False))).otherwise(
        F.instr(F.col("lname"), F.col("lterm")) > 0)
    starts = F.when(has_wild, F.like(F.col("lname"), _like_pattern(F.col("lterm"), prefix=True))).otherwise(
        F.startswith(F.col("lname"), F.col("lterm")))
    matched = cand.filter(contains).withColumn(
        "match_priority",
        F.when(F.col("lname") == F.col("lterm"), 1).when(starts, 2).otherwise(3).cast("int"))
    order = [F.col("match_priority"), F.col("name"), F.col("line_id")]
    top = top_k_per_group(matched, ["lterm"], order, limit, split_on="line_id")
    # A file of repetitive requests is small, yet its rows may be too many for the driver to gather.
    out = req.select("request_id", "lterm").hint("merge").join(top, "lterm", "inner")
    return out.select("request_id", F.col("rank").cast("int"), "line_id", "osm_id", "name", "type",
                      "longitude", "latitude", "match_priority")
