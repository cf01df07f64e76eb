"""Synthetic corpus helpers and edge-case rows that every text operator must handle."""

import random
import re

from pyspark.sql.functions import lit

from assayer.functions.batches import create_small_dataframe

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row",
    "doc",
    "id",
    "lines",
    "words",
    "gaps",
    "count",
    "node",
    "size",
    "shard",
    "a.b",
)
_SYLLABLES = ("an", "ble", "cho", "dé", "er", "fu", "gro", "hi", "jo", "ka", "lu", "mi")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "  ÉCHO Echo\x1f  梦 😀 it's\n\n2024\x00 "),
    (9005, generate_text("long", 60_000)),
    (9006, "x" * 50_000),
    (None, generate_text("no id", 70)),
    (9007, generate_text("twice", 70)),
    (9007, generate_text("twice", 70)),
    (9008, generate_text("one version", 70)),
    (9008, generate_text("another version", 70)),
    (-(2**63), generate_text("least id", 70)),
    (2**63 - 1, generate_text("least id", 70)),
]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text) rows, adding each of `COLLIDING_COLUMNS` with its name as its value."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.select("*", *[lit(name).alias(name) for name in COLLIDING_COLUMNS])


def assert_extra_columns_preserved(df):
    assert df.select(
        *[f"`{name}`" for name in COLLIDING_COLUMNS]
    ).distinct().collect() == [COLLIDING_COLUMNS]
