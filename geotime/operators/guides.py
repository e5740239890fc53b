"""Guide-writing prompts for places, and sending them to a text model in batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Guide languages by request code, and the length rule each carries.
LANGUAGES = {"ja": "Japanese", "en": "English", "it": "Italian"}
DEFAULT_LANGUAGE = "English"
LENGTH_RULES = {"Japanese": "2000 characters"}
DEFAULT_LENGTH_RULE = "500 words"

PROMPT_TEMPLATE = (
    "Write a travel guide about %s, a %s, in %s. Keep it within %s. "
    "Cover, in order: 1. an overview; 2. history and background; 3. sights worth seeing; "
    "4. local food; 5. how to get there and around; 6. practical tips for visitors."
)


def language_name(code_col):
    out = F.lit(DEFAULT_LANGUAGE)
    for code, name in LANGUAGES.items():
        out = F.when(code_col == code, F.lit(name)).otherwise(out)
    return out


def guide_prompts(requests: DataFrame, one_place_per_id: DataFrame) -> DataFrame:
    """One prompt per guide request, in its language with the language's length rule.

    ``one_place_per_id``: ``osm_id, name, type`` with at most one row per id.
    Missing places or fields fall back to 'Unknown' and 'place'.
    """
    joined = requests.join(one_place_per_id, "osm_id", "left")
    lang = language_name(F.col("language"))
    rule = F.when(lang == "Japanese", F.lit(LENGTH_RULES["Japanese"])).otherwise(F.lit(DEFAULT_LENGTH_RULE))
    out = joined.select(
        "request_id", "osm_id",
        F.coalesce(F.col("name"), F.lit("Unknown")).alias("place_name"),
        F.coalesce(F.col("type"), F.lit("place")).alias("place_type"),
        lang.alias("language"), rule.alias("length_rule"))
    return out.withColumn("prompt", F.format_string(PROMPT_TEMPLATE, "place_name", "place_type",
                                                    "language", "length_rule"))


Completer = Callable[[Sequence[str]], Sequence[str | None]]


def _complete_batches(complete: Completer, model: str):
    def run(batches):
        for pdf in batches:
            prompts = pdf["prompt"].fillna("").tolist()
            replies: list[str | None]
            errors: list[str | None]
            try:
                replies = list(complete(prompts))
                if len(replies) != len(prompts):
                    raise ValueError("reply count does not match prompt count")
                errors = [None] * len(prompts)
            except Exception:  # a failed batch is retried row by row
                replies, errors = [], []
                for p in prompts:
                    try:
                        replies.append(list(complete([p]))[0])
                        errors.append(None)
                    except Exception as exc:  # one failed row must not fail the job
                        replies.append(None)
                        errors.append(f"{type(exc).__name__}: {exc}")
            errors = [e if e is not None else (None if (r is not None and str(r).strip()) else "empty reply")
                      for r, e in zip(replies, errors)]
            out = pdf.copy()
            out["model"] = model
            out["reply"] = [r if e is None else None for r, e in zip(replies, errors)]
            out["error"] = errors
            out["ok"] = [e is None for e in errors]
            yield out
    return run


def complete_prompts(prompts: DataFrame, complete: Completer, model: str) -> DataFrame:
    """Add ``model, reply, error, ok`` to each prompt row by calling ``complete`` per batch.

    ``complete`` maps a list of prompts to a list of replies. A failing batch is
    retried one prompt at a time; a failing or empty reply marks its row
    (``ok`` false, ``error`` set) instead of failing the job.
    """
    schema = prompts.schema.simpleString()[len("struct<"):-1]
    out_schema = f"{schema},model string,reply string,error string,ok boolean"
    return prompts.mapInPandas(_complete_batches(complete, model), out_schema)


