"""Training data sampling and shared helpers for document classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from adweave.llm.columns import text_or_empty

FOLDS = 5
MAX_EXAMPLES = 40_000


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% evaluation holdout. Null ids are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0, lit(True)
    )


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample the `text` and binary `label` of up to `max_examples` documents outside the holdout.

    The ids with the lowest hashes are selected, so the sample is independent of row order and partitioning.
    Labels other than 0 and 1 are ignored. Rows are deduplicated by id, keeping the maximum label and
    the maximum text, and then by (text, label).
    """
    eligible_labels = labels.filter(col(label_col).isin(0, 1) & ~is_held_out())
    deduped_labels = eligible_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    sampled_labels = deduped_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return (
        examples.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
        .distinct()
    )


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of the positive class, smoothed to stay finite. Empty input gives 0."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
