from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_join

from adweave.llm import queries
from adweave.llm.decontamination import (
    DecontaminationConfig,
    find_contamination,
    remove_contaminated_documents,
)
from adweave.llm.fm_index import FMIndex, build_suffix_array
from adweave.llm.spans import remove_spans
from adweave.llm.sql import BENCHMARK_OVERLAP
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

SYMBOLS = st.sampled_from([1, 1, 1, 2, 3, 2**22])


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def summarize_result(result_df):
    return to_multiset(
        result_df.select(
            "doc_id", "n_words", "n_hit", array_join("item_ids", ","), "contaminated"
        )
    )


@given(symbols=st.lists(SYMBOLS, max_size=200))
def test_suffixes_are_sorted(symbols):
    text = [*symbols, *symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@given(
    symbols=st.lists(SYMBOLS, max_size=200),
    phrase=st.lists(SYMBOLS, min_size=1, max_size=5),
)
def test_fm_index_locates_every_occurrence(symbols, phrase):
    index = FMIndex(np.array(symbols, np.int32), sample_rate=5)
    pattern = np.array([symbol if symbol in symbols else -1 for symbol in phrase])
    (start,), (count,) = index.search(pattern, np.array([0]), np.array([len(phrase)]))
    expected = [
        pos
        for pos, window in enumerate(brute_force.sliding_windows(symbols, len(phrase)))
        if list(window) == phrase
    ]
    assert sorted(index.locate(np.arange(start, start + count))) == expected


@pytest.mark.parametrize(
    "rule",
    [DecontaminationConfig(), DecontaminationConfig(shard_bytes=500, block_bytes=400)],
)
def test_contamination_matches_brute_force_on_edge_cases(spark, odd_docs, rule):
    excerpt = EDGE_CASE_ROWS[5][1][-300:]
    items = [
        (10, excerpt),
        (9, excerpt.title()),
        (9, excerpt),
        (None, generate_text(7, 20)),
        (3, "ONE"),
        (4, "and, again!"),
    ]
    items += [(5, None), (6, " ... "), (7, "kelvin k"), (8, "ka")]
    docs = with_conflicting_columns(odd_docs, "spans", "item_ids", "N_HIT")
    result_df = find_contamination(
        docs, with_conflicting_columns(benchmark(spark, items)), rule, docs.columns
    )
    assert summarize_result(result_df) == to_multiset(
        brute_force.compute_contamination(EDGE_CASE_ROWS, items)
    )


def test_contamination_threshold_boundaries(spark):
    item = [f"w{i}" for i in range(15)]
    rows = [
        (1, item[:13] + ["x"] * 247),
        (2, item[:13] + ["x"] * 248),
        (3, item[:12]),
        (4, item[12:]),
        (5, []),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(doc_id, " ".join(words)) for doc_id, words in rows], 1),
        "contaminated",
    )
    clean_df = remove_contaminated_documents(
        docs, benchmark(spark, [(1, " ".join(item))])
    )
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "contaminated")) == to_multiset(
        (doc_id, "theirs") for doc_id in (2, 3, 4, 5)
    )


def test_overlapping_matches_merge_into_removable_spans(spark):
    docs = documents(spark, [(1, "Déjà vu: Red, green blue! and green blue again")])
    result_df = find_contamination(
        docs,
        benchmark(spark, [(1, "red green"), (2, "green blue")]),
        carry=docs.columns,
    )
    assert remove_spans(result_df).first().kept_text == "Déjà vu: ! and  again"


def test_handles_empty_corpus_and_empty_benchmark(spark, odd_docs, no_docs):
    assert find_contamination(no_docs, benchmark(spark, [(1, "word")])).collect() == []
    assert summarize_result(
        find_contamination(odd_docs, benchmark(spark, []))
    ) == to_multiset(brute_force.compute_contamination(EDGE_CASE_ROWS, []))


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(BENCHMARK_OVERLAP).to_arrow_table()
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir).toArrow(), expected)


def test_benchmark_overlap_matches_brute_force_on_sample(
    spark, sample_dir, sample_rows
):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(joined_ids.split(",")) if joined_ids else 0,
            sha256(joined_ids.encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, joined_ids, contaminated in brute_force.compute_contamination(
            sample_rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.benchmark_overlap(spark, sample_dir)) == to_multiset(
        expected
    )
