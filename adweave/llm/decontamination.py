"""Detect benchmark contamination in training documents.

Each task splits its documents into shards and builds a word-level FM-index per shard. Benchmark
phrases are matched by backward search, and their occurrences are located and merged into spans.
Matching compares exact words rather than hashes, and the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from adweave.errors import SettingsError
from adweave.llm.arrays import (
    LETTER_OR_DIGIT,
    TextBatch,
    WordBatch,
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
    find_segment_ids,
)
from adweave.llm.columns import columns_except, total
from adweave.llm.fm_index import FMIndex
from adweave.llm.spans import SPANS_TYPE, to_batch_spans, merge_spans, to_text_spans
from adweave.llm.tasks import map_texts, text_bytes
from adweave.storage import materialize

_SEPARATOR, _FIRST_WORD = 1, 2
_MATCH_SCHEMA = f"n_words long, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}, new_item_ids array<string>"
_RESULT_COLUMNS = ("n_words", "n_hit", "spans", "item_ids", "contaminated")


@dataclass(frozen=True)
class DecontaminationConfig:
    """Matching thresholds and memory limits for decontamination.

    A phrase is an n-gram of `window` words from a benchmark item. A document is contaminated if it has
    matches covering at least `percent` percent of its words.

    The size limits bound memory without affecting results: each index covers about `shard_bytes` of documents,
    and about `block_bytes` of the benchmark are broadcast at a time. Each block costs one pass over the corpus.
    """

    window: int = 13
    percent: int = 5
    shard_bytes: int = 3 << 20
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if min(self.window, self.shard_bytes, self.block_bytes) < 1:
            raise SettingsError(
                "The window, the shard size and the block size must be positive."
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compare each document with the `text` of every benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than the window is treated as a single phrase. The result has the `carry` columns and:

    - `n_words`, and `n_hit`, the number of words covered by any phrase match;
    - `spans`, the merged byte ranges of those words, which can be passed to `remove_spans`;
    - `item_ids`, the distinct ids of the matched items, as sorted strings;
    - `contaminated`, whether the document meets the configured threshold.

    Null and empty texts have no words in either input, and long texts are searched in full. A null
    `item_id` is not listed, though its matches count, and duplicate items count once. Each document row
    is evaluated independently of its id. An empty benchmark matches nothing, and an empty corpus yields
    no rows. Result columns replace `carry` columns of the same name.
    """
    results = _search_benchmark(
        docs, struct(columns_except(carry, _RESULT_COLUMNS)), benchmark, config
    )
    return results.select("carried.*", *_RESULT_COLUMNS)


def remove_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving all columns unchanged."""
    results = _search_benchmark(docs, struct("*"), benchmark, config)
    return results.filter(~col("contaminated")).select("carried.*")


def _search_benchmark(
    docs: DataFrame,
    passthrough: Column,
    benchmark: DataFrame,
    config: DecontaminationConfig,
) -> DataFrame:
    empty_matches = {
        "word_spans": array().cast(SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    results = docs.select("text", passthrough.alias("carried")).withColumns(
        empty_matches
    )
    for phrases, is_last in _iter_benchmark_blocks(benchmark, config):
        search = partial(
            _search_shard, docs.sparkSession.sparkContext.broadcast(phrases)
        )
        carry = ["carried", "item_ids"] if is_last else ["carried", "item_ids", "text"]
        results = map_texts(
            results,
            search,
            _MATCH_SCHEMA,
            carry,
            [col("word_spans")],
            config.shard_bytes,
        )
        results = results.withColumn(
            "item_ids",
            sort_array(array_union("item_ids", array_compact("new_item_ids"))),
        )
        results = results if is_last else materialize(results)

    n_hit = col("n_hit")
    with_hit_counts = results.withColumn(
        "n_hit",
        total(transform("word_spans", lambda span: span["stop"] - span["start"])),
    )
    return with_hit_counts.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= config.percent * col("n_words"))
    )


@dataclass(frozen=True)
class _PhraseBlock:
    """A block of benchmark phrases.

    Phrase `i` is `words[starts[i]:starts[i] + lengths[i]]` and belongs to `item_ids[items[i]]`.
    """

    words: pa.DictionaryArray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, window: int) -> _PhraseBlock:
        words = (
            TextBatch.from_arrow(block["text"].combine_chunks())
            .lower()
            .split(LETTER_OR_DIGIT)
        )
        word_counts = np.diff(words.offsets)
        items, starts = expand_ranges(
            words.offsets[:-1], np.maximum(word_counts - window + 1, word_counts > 0)
        )
        lengths = np.minimum(word_counts, window)[items]
        return cls(
            words.values.dictionary_encode(),
            starts,
            lengths,
            items,
            block["item_id"].combine_chunks(),
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: DecontaminationConfig
) -> Iterator[tuple[_PhraseBlock, bool]]:
    """Hash-partition the distinct items into blocks of about `config.block_bytes` and yield `(block, is_last)`."""
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(length("text") + length(coalesce("item_id", lit("-"))))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / config.block_bytes)
    for block_id in range(n_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        )
        yield _PhraseBlock.of(block.toArrow(), config.window), block_id == n_blocks - 1


def _search_shard(
    block: Broadcast[_PhraseBlock], texts: TextBatch, earlier_spans: pa.Array
) -> list:
    phrases = block.value
    words = texts.lower().split(LETTER_OR_DIGIT)
    dict_encoded = words.values.dictionary_encode()
    index = FMIndex(
        np.insert(
            dict_encoded.indices.to_numpy() + _FIRST_WORD, words.offsets[1:], _SEPARATOR
        )
    )
    symbol_lookup = (
        pc.add(
            pc.index_in(phrases.words.dictionary, dict_encoded.dictionary), _FIRST_WORD
        )
        .fill_null(-1)
        .to_numpy()
    )
    first_rows, counts = index.search(
        symbol_lookup[phrases.words.indices.to_numpy()], phrases.starts, phrases.lengths
    )

    # Identical phrases map to the same index rows, so deduplicate them across items and locate each only once.
    matched_phrases = np.flatnonzero(counts)
    keys = first_rows[matched_phrases] << 32 | phrases.lengths[matched_phrases]
    _, first_indices, phrase_groups = np.unique(
        keys, return_index=True, return_inverse=True
    )
    distinct_phrases = matched_phrases[first_indices]
    hit_groups, rows = expand_ranges(
        first_rows[distinct_phrases], counts[distinct_phrases]
    )
    positions = index.locate(rows)
    doc_indices = find_segment_ids(
        words.offsets + np.arange(len(words.offsets)), positions
    )

    starts = positions - doc_indices
    spans = _merge_hit_spans(
        texts,
        words,
        starts,
        starts + phrases.lengths[distinct_phrases][hit_groups],
        earlier_spans,
    )
    matched_docs, matched_items = _join_docs_to_items(
        hit_groups, doc_indices, phrase_groups, phrases.items[matched_phrases]
    )
    item_ids = to_list_array(
        np.searchsorted(matched_docs, np.arange(len(texts) + 1)),
        phrases.item_ids.take(matched_items),
    )
    return [np.diff(words.offsets), *spans, item_ids]


def _merge_hit_spans(
    texts: TextBatch,
    words: WordBatch,
    starts: np.ndarray,
    stops: np.ndarray,
    earlier_spans: pa.Array,
) -> list:
    """Merge new matches with `earlier_spans` and return each text's spans as word offsets and as byte offsets."""
    all_spans = np.concatenate(
        [to_batch_spans(words.offsets, earlier_spans), (starts, stops)], axis=1
    )
    starts, stops = merge_spans(words.offsets, *all_spans)
    byte_spans = to_text_spans(
        texts.offsets, words.starts[starts], words.stops[stops - 1]
    )
    return [to_text_spans(words.offsets, starts, stops), byte_spans]


def _join_docs_to_items(
    doc_groups: np.ndarray,
    doc_indices: np.ndarray,
    item_groups: np.ndarray,
    item_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Join documents to items on phrase group and return the distinct pairs, sorted by document."""
    doc_groups, doc_indices = _deduplicate_pairs(doc_groups, doc_indices)
    item_groups, item_indices = _deduplicate_pairs(item_groups, item_indices)
    group_sizes = np.bincount(item_groups)
    doc_rows, item_rows = expand_ranges(
        lengths_to_offsets(group_sizes)[doc_groups], group_sizes[doc_groups]
    )
    return _deduplicate_pairs(doc_indices[doc_rows], item_indices[item_rows])


def _deduplicate_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)
