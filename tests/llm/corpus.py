"""Small test corpora. All words, toxic terms and PII in them are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "kept",
        "fingerprint",
        "row",
        "key",
        "seed",
        "doc",
        "item",
        "words",
        "piece",
    ),
    *(
        "length",
        "ids",
        "toxic",
        "count",
        "span",
        "hit",
        "kind",
        "body",
        "content",
        "given",
    ),
    *(
        "listed",
        "mark",
        "group",
        "identity",
        "whole",
        "mask",
        "part",
        "origin",
        "first_ids",
    ),
    *(
        "conversation",
        "stretch",
        "seen",
        "position",
        "tree",
        "old",
        "pair",
        "node",
        "side",
    ),
)

SYLLABLES = {
    "en": ("th", "er", "on", "an", "ing", "ed", "st", "ou", "wh", "ly"),
    "de": ("sch", "ein", "ung", "ach", "ber", "zu", "keit", "ü", "pf", "ge"),
    "es": ("ción", "ña", "os", "que", "ado", "ll", "ra", "mi", "ez", "í"),
}


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    """Generate ``count`` random words of one to four syllables."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, lang: str = "en") -> str:
    """Generate a string of ``count`` space-separated random words."""
    return " ".join(words(rng, count, lang))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names collide with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, with the conflicting columns added."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    return with_conflicting_columns(df.coalesce(partitions))
