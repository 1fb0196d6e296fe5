"""Small synthetic corpora for tests."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = ["ka", "lo", "mi", "ré", "su", "tan", "ve", "zü", "bri", "o", "ña", "pel"]
INTERNAL_NAMES = [
    "key",
    "row",
    "carried",
    "_0",
    "_1",
    "label",
    "start",
    "leads",
    "copy",
    "tie",
    "shard",
    "a.b`c",
]


def generate_text(seed, n_words):
    """Generate sentences of synthetic words. Texts from different seeds have no long substring in common."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(separators) for word in words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (
        5,
        "İstanbul KELVIN K ß no break \x00 nul 漢字 😀 é it's we'll 1234 <|endoftext|>",
    ),
    (6, generate_text(6, 40_000)),
    (7, generate_text(7, 200)),
    (7, generate_text(7, 200)),
    (8, generate_text(8, 120)),
    (8, generate_text(9, 120)),
    (None, generate_text(10, 90)),
    (None, None),
    (-9, "x" * 5_000),
    (2**62, "again and " * 500),
]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) pairs."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df, *output_columns):
    """Add columns whose names collide with an operator's output and intermediate columns."""
    names = dict.fromkeys([*INTERNAL_NAMES, *output_columns])
    return df.select("*", *(lit("theirs").alias(name) for name in names))


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
