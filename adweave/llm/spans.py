"""Utilities for merging and removing spans (byte ranges) of text."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adweave.llm.arrays import TextBatch, to_list_array, find_segment_ids
from adweave.llm.tasks import map_texts

SPANS_TYPE = "array<struct<start: long, stop: long>>"
REMOVAL_COLUMNS = ("n_bytes", "spans", "kept_bytes", "kept_text")

_REMOVAL_SCHEMA = (
    f"n_bytes long, spans {SPANS_TYPE}, kept_bytes binary, kept_text string"
)


def remove_spans(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    only: Callable[[bytes], bool] = bool,
) -> DataFrame:
    """Merge each row's `spans` and remove from `text` those whose bytes satisfy `only`. Null `spans` remove nothing.

    Returns the `carry` columns, the original length `n_bytes`, the removed `spans`, the exact remaining
    `kept_bytes`, and `kept_text`, which also drops partial characters left at span boundaries.
    """
    return map_texts(
        docs, partial(_remove_spans_batch, only), _REMOVAL_SCHEMA, carry, [col("spans")]
    )


def remove_and_mark_spans(
    docs: DataFrame, carry: Sequence[str], is_marked: Callable[[bytes], bool]
) -> DataFrame:
    """Like `remove_spans`, but also return the merged `marks` ranges that satisfy `is_marked`. Marks remove no text."""
    schema = f"{_REMOVAL_SCHEMA}, marks {SPANS_TYPE}"
    return map_texts(
        docs,
        partial(_remove_and_mark_spans_batch, is_marked),
        schema,
        carry,
        [col("spans"), col("marks")],
    )


def merge_spans(
    offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort a batch's non-empty ranges and merge those that overlap or are adjacent within the same text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_stops[:-1]) | (
        np.diff(find_segment_ids(offsets, starts)) > 0
    )
    return starts[is_new_span], max_stops[np.roll(is_new_span, -1)]


def to_batch_spans(
    offsets: np.ndarray, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text span lists to batch-relative start and stop offsets."""
    flat_spans = spans.flatten()
    text_offsets = np.repeat(
        offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    return (
        text_offsets + flat_spans.field("start").to_numpy(),
        text_offsets + flat_spans.field("stop").to_numpy(),
    )


def to_text_spans(
    offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Convert sorted batch-relative ranges to per-text span lists."""
    text_offsets = offsets[find_segment_ids(offsets, starts)]
    flat_spans = pa.StructArray.from_arrays(
        [starts - text_offsets, stops - text_offsets], ["start", "stop"]
    )
    return to_list_array(np.searchsorted(starts, offsets), flat_spans)


def _remove_spans_batch(
    only: Callable[[bytes], bool], texts: TextBatch, spans: pa.Array
) -> list:
    merged_spans = to_text_spans(
        texts.offsets,
        *merge_spans(texts.offsets, *to_batch_spans(texts.offsets, spans)),
    )
    removed_per_text = []
    kept_bytes = []
    kept_text = []
    for text, candidate_spans in zip(texts, merged_spans.to_pylist(), strict=True):
        removed = [
            span for span in candidate_spans if only(text[span["start"] : span["stop"]])
        ]
        starts, stops = [0, *(span["stop"] for span in removed)], [
            *(span["start"] for span in removed),
            len(text),
        ]
        parts = [text[start:stop] for start, stop in zip(starts, stops, strict=True)]
        removed_per_text.append(removed)
        kept_bytes.append(b"".join(parts))
        kept_text.append("".join(part.decode(errors="ignore") for part in parts))
    return [texts.lengths, removed_per_text, kept_bytes, kept_text]


def _remove_and_mark_spans_batch(
    is_marked: Callable[[bytes], bool],
    texts: TextBatch,
    spans: pa.Array,
    marks: pa.Array,
) -> list:
    _, marked_spans, _, _ = _remove_spans_batch(is_marked, texts, marks)
    return [*_remove_spans_batch(bool, texts, spans), marked_spans]
