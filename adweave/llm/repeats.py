"""Exact substring deduplication using a distributed sparse suffix array.

Solves the problem from Lee et al., "Deduplicating training data makes language models better" (2022).
Shuffling a suffix for every byte would multiply the corpus size by the window length, so instead:

1. Each window selects a content-defined anchor. Identical windows select the same anchor, so indexing only
   anchor suffixes misses no duplicates. Each suffix is shuffled as a piece: the text covering all its windows.
2. Suffixes with a unique prefix (the first `lead` bytes) cannot share a window and are filtered out.
3. The remaining suffixes are range-partitioned by prefix using sampled boundaries, and each task processes
   its partition one bucket at a time. Each bucket is sorted with multikey quicksort, and duplicate windows
   are identified from the longest common prefixes.
4. Skewed prefixes are split on the bytes that follow them, which keeps bucket sizes bounded.
   Windows at a bucket boundary must be compared across buckets: they are reversed and go through step 3
   again. Any that are still at a boundary are grouped by content, with at most one row per bucket.

All matches are verified byte for byte. A hash collision in step 2 can only add an unnecessary candidate.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    flatten,
    lit,
    posexplode,
    size,
    struct,
    substr,
    when,
    xxhash64,
)

from adweave.errors import SettingsError
from adweave.llm.arrays import TextBatch, expand_ranges, to_list_array, find_segment_ids
from adweave.llm.columns import DOCUMENT_KEY_TYPE, columns_except, document_key
from adweave.llm.spans import (
    REMOVAL_COLUMNS,
    SPANS_TYPE,
    to_batch_spans,
    remove_and_mark_spans,
    remove_spans,
    merge_spans,
)
from adweave.llm.suffix_sort import (
    WORD_BYTES,
    find_anchored_pieces,
    find_bucket_duplicates,
    hash_prefixes,
)
from adweave.llm.tasks import (
    map_batches,
    map_texts,
    iter_text_batches,
    text_bytes,
    rebatch_by_group,
)
from adweave.storage import WorkFolder, materialize, create_work_folder

WINDOW_BYTES = 400
PASSAGE_WORDS = 50
PASSAGE_WINDOW_BYTES = 240
SHORTEST_PASSAGE_BYTES = 2 * PASSAGE_WORDS + 1
LEAD_BYTES = 64
BUCKET_SUFFIXES = 25_000
CROWDED_SHARE = 0.25
MAX_LISTED_LEADS = 10_000

# Each row is a byte range of a document: a candidate if `piece` is set, or a confirmed duplicate if it is null.
_RANGES = f"key {DOCUMENT_KEY_TYPE}, start long, stop long, anchor int, piece binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    carry: Sequence[str] = ("doc_id",),
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove every byte covered by a substring of `window` bytes that occurs more than once in the corpus.

    All occurrences are removed, within or across documents, even if they overlap. Matches are found in the
    original input and never cross document boundaries. Returns the `carry` columns and those of `remove_spans`.
    `bucket_suffixes` bounds task memory (about 4 kB per suffix) and does not affect the result.

    Null and empty texts have zero bytes, and long texts are not truncated. Each row is a separate document
    regardless of its id, so duplicate rows remove each other's text. Empty input returns no rows, and an
    output column replaces any `carry` column of the same name.
    """
    row = struct(columns_except(carry, REMOVAL_COLUMNS))
    return remove_spans(
        _with_duplicate_spans(docs, row, window, bucket_suffixes), ["row"]
    ).select("row.*", *REMOVAL_COLUMNS)


def is_passage(run: bytes) -> bool:
    """Return whether a duplicate span is longer than a stock phrase: over 50 words or at least 400 bytes."""
    return len(run) >= WINDOW_BYTES or len(run.split()) > PASSAGE_WORDS


def remove_duplicates_and_mark_passages(
    docs: DataFrame, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Like `remove_duplicate_substrings`, but add `passages`: duplicate input byte ranges that satisfy `is_passage`.

    A passage of over 50 words can be well under 400 bytes, in which case it is not removed. To mark all of these,
    a second search uses the minimum length of 51 words as its window. Adjacent or overlapping ranges are merged.
    """
    keyed = _key_documents(
        docs, struct(columns_except(carry, [*REMOVAL_COLUMNS, "passages"]))
    )
    long_spans = _find_duplicate_spans(keyed, WINDOW_BYTES, BUCKET_SUFFIXES)
    short_spans = _find_duplicate_spans(
        keyed, SHORTEST_PASSAGE_BYTES, BUCKET_SUFFIXES, known=long_spans
    ).withColumnRenamed("spans", "short")
    marks = flatten(array_compact(array("spans", "short")))
    joined = (
        keyed.join(long_spans, "key", "left")
        .join(short_spans, "key", "left")
        .withColumn("marks", marks)
    )
    return remove_and_mark_spans(joined, ["row"], is_passage).select(
        "row.*", *REMOVAL_COLUMNS, col("marks").alias("passages")
    )


def deduplicate_text(
    docs: DataFrame,
    window: int = PASSAGE_WINDOW_BYTES,
    should_remove: Callable[[bytes], bool] = is_passage,
) -> DataFrame:
    """Remove duplicate spans that satisfy `should_remove` from `text`, leaving all other columns unchanged.

    Matching follows `remove_duplicate_substrings`, but `window` defaults to 240 bytes because 50 words of prose
    can be well under 400. Spans shorter than `window` are kept regardless of word count. Rows left with only
    whitespace after removal are dropped. Rows with nothing removed are always kept, even if their text is null.
    """
    other_columns = struct(columns_except(docs.columns, ["text"]))
    row = struct(col("text").isNull().alias("was_null"), other_columns.alias("others"))
    deduplicated = remove_spans(
        _with_duplicate_spans(docs, row, window, BUCKET_SUFFIXES),
        ["row"],
        should_remove,
    )
    filtered = deduplicated.filter((size("spans") == 0) | col("kept_text").rlike(r"\S"))
    result = filtered.select(
        "row.others.*", when(~col("row.was_null"), col("kept_text")).alias("text")
    )
    return result.select(columns_except(docs.columns, []))


def _with_duplicate_spans(
    docs: DataFrame, row: Column, window: int, bucket_suffixes: int
) -> DataFrame:
    if window < WORD_BYTES or bucket_suffixes < 1:
        raise SettingsError(
            f"A window needs at least {WORD_BYTES} bytes, and a bucket at least one suffix."
        )
    keyed = _key_documents(docs, row)
    return keyed.join(
        _find_duplicate_spans(keyed, window, bucket_suffixes), "key", "left"
    )


def _key_documents(docs: DataFrame, row: Column) -> DataFrame:
    return docs.select(document_key().alias("key"), "text", row.alias("row"))


def _find_duplicate_spans(
    keyed: DataFrame, window: int, bucket_suffixes: int, known: DataFrame | None = None
) -> DataFrame:
    """Return the `spans` covering duplicate windows for each `key`. Windows inside `known` spans may be omitted."""
    with create_work_folder(keyed.sparkSession) as work_folder:
        duplicates = _find_duplicate_ranges(
            keyed, window, bucket_suffixes, work_folder, known
        )
        return materialize(
            duplicates.groupBy("key").agg(
                collect_set(struct("start", "stop")).alias("spans")
            )
        )


def _find_duplicate_ranges(
    keyed: DataFrame,
    window: int,
    bucket_suffixes: int,
    work_folder: WorkFolder,
    known: DataFrame | None,
) -> DataFrame:
    """Return (`key`, `start`, `stop`) ranges that, with any `known` spans, cover exactly the duplicate windows."""
    lead = min(LEAD_BYTES, max(window // 2 // WORD_BYTES, 1) * WORD_BYTES)
    is_duplicate = col("piece").isNull()

    def map_and_checkpoint(
        df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator[list]]
    ) -> DataFrame:
        return work_folder.keep(
            map_batches(df, func, _RANGES).withColumn("lead", xxhash64(_suffix(lead)))
        )

    def compare_pieces(ranges: DataFrame, *, single_windows: bool) -> DataFrame:
        partitioned = _range_partition_pieces(ranges, lead, bucket_suffixes)
        return map_and_checkpoint(
            partitioned,
            partial(_compare_buckets, window, lead, bucket_suffixes, single_windows),
        )

    candidate_docs = keyed.join(
        _find_shared_prefixes(keyed, window, lead, work_folder, known), "key"
    ).select(text_bytes(), "key", "leads")
    extracted = map_and_checkpoint(
        candidate_docs, partial(_extract_candidate_pieces, window, lead)
    )
    forward = compare_pieces(extracted, single_windows=False)
    backward = compare_pieces(forward, single_windows=True)
    boundary_windows = backward.filter(~is_duplicate).withColumn(
        "buckets", count("*").over(Window.partitionBy("piece"))
    )
    reversed_duplicates = backward.filter(is_duplicate).unionByName(
        boundary_windows.filter(col("buckets") > 1).drop("buckets")
    )

    boundary_duplicates = reversed_duplicates.select(
        "key", (-col("stop")).alias("start"), (-col("start")).alias("stop")
    )
    return (
        extracted.unionByName(forward)
        .filter(is_duplicate)
        .select("key", "start", "stop")
        .unionByName(boundary_duplicates)
    )


def _find_shared_prefixes(
    keyed: DataFrame,
    window: int,
    lead: int,
    work_folder: WorkFolder,
    known: DataFrame | None,
) -> DataFrame:
    """For each `key`, return its prefix hashes (`leads`) that occur more than once in the corpus.

    Prefixes whose pieces all lie within `known` spans cannot reveal new duplicates and are omitted.
    """
    docs = (
        keyed.withColumn("spans", lit(None).cast(SPANS_TYPE))
        if known is None
        else keyed.join(known, "key", "left")
    )
    schema = "open array<long>, covered array<long>"
    doc_prefixes = work_folder.keep(
        map_texts(
            docs,
            partial(_list_prefix_hashes, window, lead),
            schema,
            ["key"],
            [col("spans")],
        )
    )
    exploded = posexplode(concat("open", "covered")).alias("place", "lead")
    prefixes = doc_prefixes.withColumn("n_open", size("open")).select(
        "key", "n_open", exploded
    )
    is_candidate = (count("*") > 1) & bool_or(col("place") < col("n_open"))
    shared_prefixes = work_folder.keep(
        prefixes.groupBy("lead")
        .agg(is_candidate.alias("is_needed"))
        .filter("is_needed")
        .select("lead")
    )
    return (
        prefixes.join(shared_prefixes, "lead", "left_semi")
        .groupBy("key")
        .agg(collect_set("lead").alias("leads"))
    )


def _range_partition_pieces(
    ranges: DataFrame, lead: int, bucket_suffixes: int
) -> DataFrame:
    """Range-partition and sort checkpointed pieces so that splitting at any `group` boundary respects suffix order.

    Pieces are grouped by prefix. If a prefix would exceed `CROWDED_SHARE` of a bucket or task, each of its pieces
    gets its own group, keyed by file and row index. The partition count is capped at `spark.sql.shuffle.partitions`.
    """
    row_id = xxhash64("_metadata.file_name", "_metadata.row_index")
    pieces = ranges.withColumn("origin", row_id).filter(col("anchor").isNotNull())
    n_pieces = pieces.count()
    max_partitions = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_skewed = _is_skewed_prefix(
        pieces, max(CROWDED_SHARE * min(bucket_suffixes, n_pieces / max_partitions), 1)
    )

    group_key = when(is_skewed, col("origin")).otherwise(col("lead"))
    grouped = pieces.withColumns({"is_crowded": is_skewed, "group": group_key}).drop(
        "lead", "origin"
    )
    sort_keys = [
        when(col("is_crowded"), _suffix()).otherwise(_suffix(lead)),
        col("group"),
    ]
    n_partitions = min(max(math.ceil(n_pieces / bucket_suffixes), 1), max_partitions)
    return grouped.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def _is_skewed_prefix(pieces: DataFrame, threshold: float) -> Column:
    """Flag prefixes with more than `threshold` pieces. If there are too many to collect, flag every prefix."""
    skewed_prefixes = (
        pieces.groupBy("lead")
        .count()
        .filter(col("count") > threshold)
        .take(MAX_LISTED_LEADS + 1)
    )
    return (
        col("lead").isin([row.lead for row in skewed_prefixes])
        if len(skewed_prefixes) <= MAX_LISTED_LEADS
        else lit(True)
    )


def _suffix(length: int | None = None) -> Column:
    """Return the suffix of a piece starting at its anchor, optionally truncated to `length` bytes."""
    return substr("piece", col("anchor") + 1, None if length is None else lit(length))


def _list_prefix_hashes(
    window: int, lead: int, texts: TextBatch, known: pa.Array
) -> list[pa.Array]:
    """Return each text's prefix hashes in two lists: pieces not fully covered by `known` spans, then covered pieces."""
    starts, anchors, stops = find_anchored_pieces(texts, window, lead)
    known_starts, known_stops = merge_spans(
        texts.offsets, *to_batch_spans(texts.offsets, known)
    )
    is_uncovered = (
        stops
        > np.append(0, known_stops)[np.searchsorted(known_starts, starts, "right")]
    )
    return [
        _hash_anchor_prefixes(texts, anchors[is_uncovered], lead),
        _hash_anchor_prefixes(texts, anchors[~is_uncovered], lead),
    ]


def _hash_anchor_prefixes(texts: TextBatch, anchors: np.ndarray, lead: int) -> pa.Array:
    """Hash the prefix at each anchor, keeping at most two copies per text, which is enough to detect a duplicate."""
    text_indices = find_segment_ids(texts.offsets, anchors)
    hashes = hash_prefixes(texts, anchors, lead)
    hashes = hashes[np.lexsort([hashes, text_indices])]
    keep_mask = np.ones(len(text_indices), bool)
    keep_mask[2:] = (text_indices[2:] != text_indices[:-2]) | (
        hashes[2:] != hashes[:-2]
    )
    return to_list_array(
        np.searchsorted(text_indices[keep_mask], np.arange(len(texts) + 1)),
        hashes[keep_mask],
    )


def _extract_candidate_pieces(
    window: int, lead: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield each batch's distinct pieces with a shared prefix, then the ranges of pieces duplicated within the batch."""
    for texts, (keys, shared_prefixes) in iter_text_batches(batches):
        starts, anchors, stops = find_anchored_pieces(texts, window, lead)
        is_shared = np.isin(
            hash_prefixes(texts, anchors, lead), shared_prefixes.flatten().to_numpy()
        )
        starts = starts[is_shared]
        anchors = anchors[is_shared]
        stops = stops[is_shared]
        ranges = _Ranges(texts, keys, np.zeros(len(texts), np.int64))
        pieces, is_duplicate = ranges.distinct_pieces(starts, anchors, stops)
        yield pieces
        yield ranges.repeats(
            *merge_spans(texts.offsets, starts[is_duplicate], stops[is_duplicate])
        )


def _compare_buckets(
    window: int,
    lead: int,
    bucket_suffixes: int,
    single_windows: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    """Yield each bucket's duplicates, then its boundary windows: individually if `single_windows`, else as reversed pieces."""
    for bucket in rebatch_by_group(batches, "group", bucket_suffixes):
        pieces, anchors = TextBatch.from_arrow(bucket["piece"]), bucket[
            "anchor"
        ].to_numpy().astype(np.int64)
        ranges, piece_offsets = (
            _Ranges(pieces, bucket["key"], bucket["start"].to_numpy()),
            pieces.offsets[:-1],
        )
        starts, stops, boundary_stops = find_bucket_duplicates(pieces, anchors, window)
        yield ranges.repeats(
            (piece_offsets + starts)[starts < stops],
            (piece_offsets + stops)[starts < stops],
        )

        starts, anchors, stops = (
            offsets[boundary_stops >= window]
            for offsets in (
                piece_offsets,
                piece_offsets + anchors,
                piece_offsets + boundary_stops,
            )
        )
        if single_windows:
            piece_indices, starts = expand_ranges(starts, stops - starts - window + 1)
            yield ranges.distinct_pieces(
                starts, anchors[piece_indices], starts + window
            )[0]
        else:
            n_bytes = len(pieces.data)
            yield ranges.mirrored().distinct_pieces(
                n_bytes - stops, n_bytes - anchors - lead, n_bytes - starts
            )[0]


class _Ranges:
    """Builds `_RANGES` rows from batch offsets. `keys` and `doc_offsets` give each string's document and start in it."""

    def __init__(
        self, texts: TextBatch, keys: pa.Array, doc_offsets: np.ndarray
    ) -> None:
        self._texts = texts
        self._keys = keys
        self._origins = doc_offsets

    def mirrored(self) -> "_Ranges":
        """Return a builder over the reversed batch. A document range [a, b) becomes [-b, -a)."""
        texts = TextBatch(
            self._texts.data[::-1], len(self._texts.data) - self._texts.offsets[::-1]
        )
        return _Ranges(
            texts, self._keys[::-1], -(self._origins + self._texts.lengths)[::-1]
        )

    def repeats(self, starts: np.ndarray, stops: np.ndarray) -> list:
        """Build rows for confirmed duplicate ranges."""
        return [
            *self._placed(starts, stops),
            pa.nulls(len(starts), pa.int32()),
            pa.nulls(len(starts), pa.binary()),
        ]

    def distinct_pieces(
        self, starts: np.ndarray, anchors: np.ndarray, stops: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Return rows for the first occurrence of each piece, and a mask of all input pieces that have a duplicate."""
        data = self._texts.data.tobytes()
        anchor_offsets = anchors - starts
        first_index_by_piece = {}
        pieces = zip(
            anchor_offsets.data,
            map(data.__getitem__, map(slice, starts.data, stops.data)),
            strict=True,
        )
        first_indices = np.fromiter(
            map(first_index_by_piece.setdefault, pieces, range(len(starts))), np.int64
        )
        unique_indices = np.fromiter(first_index_by_piece.values(), np.int64)
        columns = [
            *self._placed(starts[unique_indices], stops[unique_indices]),
            anchor_offsets[unique_indices],
            [piece for _, piece in first_index_by_piece],
        ]
        return columns, np.bincount(first_indices)[first_indices] > 1

    def _placed(self, starts: np.ndarray, stops: np.ndarray) -> list:
        text_indices = find_segment_ids(self._texts.offsets, starts)
        shift = self._origins[text_indices] - self._texts.offsets[text_indices]
        return [self._keys.take(text_indices), starts + shift, stops + shift]
