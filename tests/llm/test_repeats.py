import random
import re
import string
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from adweave.errors import SettingsError
from adweave.llm import queries, repeats
from adweave.llm.arrays import TextBatch
from adweave.llm.repeats import (
    remove_duplicate_substrings,
    remove_duplicates_and_mark_passages,
    deduplicate_text,
)
from adweave.llm.suffix_sort import find_anchored_pieces, sort_strings
from adweave.llm.tasks import rebatch_by_group
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

STRINGS = st.lists(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"aaaaaaa"])).map(b"".join),
    min_size=1,
)


def summarize_result(result):
    return to_multiset(
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.kept_bytes))
        for row in result.collect()
    )


@given(strings=STRINGS)
def test_multikey_quicksort_sorts_and_finds_common_prefixes(strings):
    texts = TextBatch.from_arrow(pa.array(strings))
    result = sort_strings(texts.data, texts.offsets[:-1], texts.lengths)
    assert [strings[i] for i in np.argsort(result.rank)] == sorted(strings)
    assert result.common[1:].tolist() == [
        len(commonprefix(pair)) for pair in pairwise(sorted(strings))
    ]


@given(strings=STRINGS)
def test_pieces_cover_each_window_once_with_consistent_anchors(strings):
    texts = TextBatch.from_arrow(pa.array(strings))
    offsets = {}
    covered = []
    for start, anchor, stop in zip(*find_anchored_pieces(texts, 16, 8), strict=True):
        for pos in range(start, stop - 15):
            assert (
                0
                <= offsets.setdefault(
                    texts.data[pos : pos + 16].tobytes(), anchor - pos
                )
                == anchor - pos
                <= 8
            )
            covered.append(pos)
    assert covered == [
        pos
        for start, stop in pairwise(texts.offsets)
        for pos in range(start, stop - 15)
    ]


@pytest.mark.parametrize(
    ("window", "bucket_suffixes"), [(8, 100), (24, 150), (60, 100), (60, 10_000)]
)
def test_removes_duplicates_across_bucket_boundaries(spark, window, bucket_suffixes):
    rng = random.Random(window)
    passages = [
        generate_text(seed, 30)[:size]
        for seed, size in enumerate([window - 6, window - 1, window, window + 9])
    ]

    def generate_noise():
        return "".join(rng.choices("ab\0", k=rng.randint(0, 7)))

    rows = [
        (
            doc_id,
            "".join(generate_noise() + rng.choice(passages) for _ in range(2))
            + generate_noise(),
        )
        for doc_id in range(400)
    ]
    result = remove_duplicate_substrings(
        documents(spark, rows, 8), window, bucket_suffixes=bucket_suffixes
    )
    assert summarize_result(result) == to_multiset(
        brute_force.remove_repeats(rows, window)
    )


@given(
    values=st.lists(st.lists(st.sampled_from([-(2**63), 0, 2**63 - 1]))),
    size=st.integers(1, 6),
)
def test_rebatch_splits_at_first_group_boundary_after_target_size(values, size):
    batches = (
        pa.record_batch({"group": pa.array(group_ids, pa.int64())})
        for group_ids in values
    )
    buckets = [
        bucket["group"].to_pylist()
        for bucket in rebatch_by_group(batches, "group", size)
    ]
    assert sum(buckets, []) == sum(values, [])
    assert all(bucket and len(set(bucket[size - 1 :])) <= 1 for bucket in buckets)
    assert all(
        len(bucket) >= size and bucket[-1] != next_bucket[0]
        for bucket, next_bucket in pairwise(buckets)
    )


@pytest.mark.parametrize(("partitions", "listed"), [(1, 1_000), (3, 1_000), (3, 0)])
def test_handles_skewed_prefixes_with_many_buckets_per_task(
    spark, session_settings, monkeypatch, partitions, listed
):
    monkeypatch.setattr(repeats, "MAX_LISTED_LEADS", listed)
    session_settings(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 70,
        }
    )
    shared_text = generate_text("common", 12)
    rows = [
        (n, f"{n}{shared_text[n % 9 :]}{n}{generate_text(n // 3, 15)[n % 7 :]}{n}")
        for n in range(300)
    ] + [(7, shared_text)] * 150
    result = remove_duplicate_substrings(
        documents(spark, rows, 8), 40, bucket_suffixes=40
    )
    assert summarize_result(result) == to_multiset(brute_force.remove_repeats(rows, 40))


def test_matches_require_full_window_within_one_document(spark):
    text = generate_text(1, 900).encode("ascii", "ignore").decode()
    long_text = text[:400]
    short_text = text[1000:1399]
    split_text = text[2000:2400]
    rows = [
        (1, f"A{long_text}B"),
        (2, f"C{long_text}D"),
        (3, f"E{short_text}F"),
        (4, f"G{short_text}H"),
    ]
    rows += [
        (5, split_text[:200]),
        (6, split_text[200:]),
        (7, split_text),
        (8, "z" * 400),
        (9, "y" * 401),
    ]
    actual = dict(
        remove_duplicate_substrings(documents(spark, rows, 1))
        .select("doc_id", "kept_text")
        .collect()
    )
    assert actual == dict(rows) | {1: "AB", 2: "CD", 9: ""}


def test_removal_matches_brute_force_on_edge_cases(odd_docs):
    docs = with_conflicting_columns(odd_docs, "spans", "n_bytes")
    assert summarize_result(
        remove_duplicate_substrings(docs, carry=docs.columns)
    ) == to_multiset(brute_force.remove_repeats(EDGE_CASE_ROWS, 400))


def test_deduplicate_text_keeps_valid_utf8_and_drops_emptied_rows(spark):
    passage = generate_text(1, 100)
    rows = [
        (1, f"one ä{passage}é end"),
        (2, f"two ¤{passage}è end"),
        (3, f" {passage}"),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "spans", "kept_text")
    deduplicated_df = deduplicate_text(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(1, "one  end"), (2, "two  end"), (4, None), (5, "")]
    assert to_multiset(
        deduplicated_df.select("doc_id", "text", "spans")
    ) == to_multiset((*row, "theirs") for row in expected)


def test_deduplicate_text_removes_passages_over_fifty_words_and_keeps_shorter_phrases(
    spark,
):
    passage, phrase = (
        " ".join(f"{prefix}{n:03}" for n in range(n_words))
        for prefix, n_words in (("a", 51), ("b", 50))
    )
    rows = [(1, f"({passage}) and ({phrase})"), (2, f"[{phrase}] or [{passage}]")]
    assert to_multiset(deduplicate_text(documents(spark, rows))) == to_multiset(
        [(1, f"() and ({phrase})"), (2, f"[{phrase}] or []")]
    )


def test_accepts_empty_corpus_and_rejects_too_small_window(no_docs):
    assert remove_duplicate_substrings(no_docs).collect() == []
    with pytest.raises(SettingsError):
        remove_duplicate_substrings(no_docs, window=7)


def test_repeated_passages_query_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, size, size - len(kept_bytes), n_spans, sha256(kept_bytes).hexdigest())
        for doc_id, size, n_spans, kept_bytes in brute_force.remove_repeats(
            sample_rows, 400
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        expected
    )


def count_passage_bytes(rows):
    """Yield each row's duplicate passage byte count, using 101-byte windows (51 one-letter words plus spaces)."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[pos : pos + 101]) for text in texts for pos in range(len(text) - 100)
    )
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - 100):
            if window_counts[hash(text[pos : pos + 101])] > 1:
                duplicate_mask[pos : pos + 101] = b"\1" * 101
        runs = [text[slice(*run.span())] for run in re.finditer(b"\1+", duplicate_mask)]
        yield sum(len(run) for run in runs if len(run) >= 400 or len(run.split()) > 50)


def test_marks_short_passages_even_if_their_duplicate_is_removed(spark):
    passage = " ".join(string.ascii_letters[:51])
    phrase = " ".join(string.ascii_letters[:1:-1])
    duplicate_text = f"{generate_text(1, 100)}<{passage}>{generate_text(2, 100)}"
    rows = [
        (1, f"({passage})"),
        (2, duplicate_text),
        (3, duplicate_text),
        (4, f"({phrase})"),
        (5, f"[{phrase}]"),
    ]
    result = remove_duplicates_and_mark_passages(documents(spark, rows)).collect()
    full_span = [(0, len(duplicate_text.encode()))]
    assert {row.doc_id: row.passages for row in result} == {
        1: [(1, 102)],
        2: full_span,
        3: full_span,
        4: [],
        5: [],
    }
    assert {row.doc_id: row.kept_text for row in result} == dict(rows) | {2: "", 3: ""}


def test_passage_marking_handles_edge_cases_and_empty_corpus(odd_docs, no_docs):
    docs = with_conflicting_columns(odd_docs, "spans", "short", "marks", "passages")
    result = remove_duplicates_and_mark_passages(docs, docs.columns).collect()
    sizes = [
        (row.doc_id, sum(stop - start for start, stop in row.passages))
        for row in result
    ]
    assert to_multiset(sizes) == to_multiset(
        zip(
            (doc_id for doc_id, _ in EDGE_CASE_ROWS),
            count_passage_bytes(EDGE_CASE_ROWS),
            strict=True,
        )
    )
    assert remove_duplicates_and_mark_passages(no_docs).collect() == []


def test_repeated_bytes_and_words_query_matches_brute_force(
    spark, sample_dir, sample_rows
):
    removals = brute_force.remove_repeats(sample_rows, 400)
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            n_spans,
            sha256(kept_bytes).hexdigest(),
            n_marked > 0,
            n_marked,
        )
        for (doc_id, size, n_spans, kept_bytes), n_marked in zip(
            removals, count_passage_bytes(sample_rows), strict=True
        )
    ]
    report = queries.repeated_bytes_and_words(spark, sample_dir).collect()
    assert to_multiset(report) == to_multiset(expected)
    assert any(row.has_passage and not row.n_removed for row in report)
