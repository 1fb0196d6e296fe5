import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from adweave.llm import queries
from adweave.llm.pigeonhole import (
    BitLayout,
    ProbePlanner,
    allocate_thresholds,
    partition_bits_by_correlation,
    find_spanning_edges,
)
from adweave.llm.simhash import find_near_duplicate_groups, one_per_group
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)


def generate_chained_fingerprints(seed, count):
    """Generate fingerprints, most within a few bits of an earlier one and a third clustered around the first."""
    rng, values = random.Random(seed), [0, 2**64 - 1]
    while len(values) < count:
        base = rng.choice(
            [
                values[0],
                rng.choice(values),
                rng.choice([values[-1], rng.getrandbits(64)]),
            ]
        )
        values.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    return np.unique(np.array(values, np.uint64)).view(np.int64)


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(4, 2_048), (4, 60), (1, 200), (7, 200), (0, 200)]
)
def test_spanning_edges_match_brute_force_components(spark, distance, tile_rows):
    values = generate_chained_fingerprints(distance, 1_500)
    edges = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": values})), distance, tile_rows
    ).collect()
    assert brute_force.find_connected_components(
        values.tolist(), edges
    ) == brute_force.find_hamming_components(values.tolist(), distance)


def test_clique_produces_sparse_edges(spark):
    values = sorted({1 << i | 1 << j for i in range(40) for j in range(40)})
    assert find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": values})), 4
    ).count() < 10 * len(values)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).random((3, 6, 20)).cumsum(axis=1)
    valid_allocations = [
        units for units in product(range(6), repeat=3) if sum(units) == 5
    ]
    for probe, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda units: costs[range(3), units, probe].sum()
        )


def test_skewed_bit_partition_is_not_probed():
    values = np.random.default_rng(2).integers(0, 2**48, 5_000, np.uint64) << 16
    layout = BitLayout(
        [list(range(start, start + 16)) for start in range(0, 64, 16)], 2
    )
    thresholds = allocate_thresholds(
        ProbePlanner(layout, layout.histograms(values), len(values), 4).costs(values)
    )
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 4 - 4 + 1).all()


def test_correlated_bits_share_a_partition():
    correlation = np.equal.outer(np.arange(64) % 4, np.arange(64) % 4) * -0.5
    assert sorted(map(sorted, partition_bits_by_correlation(correlation, 4))) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_groups_match_brute_force_on_edge_cases(odd_docs):
    groups = find_near_duplicate_groups(
        with_conflicting_columns(odd_docs, "fingerprint", "component_id")
    ).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    ]
    assert to_multiset(unsigned_rows) == to_multiset(
        brute_force.near_duplicate_groups(EDGE_CASE_ROWS)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 3_000)
    other_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    rows = [
        (5, text),
        (5, text),
        (6, text + " end"),
        (None, text),
        (5, other_text),
        (None, null_id_text),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + [(None, null_id_text)]), "fingerprint"
    )
    deduplicated_df = one_per_group(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(5, text), (5, other_text), (None, null_id_text), (8, None)]
    )


def test_deduplication_shuffles_each_join_side_once(spark, session_settings, capsys):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    one_per_group(documents(spark, [(1, "text")])).explain()
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((?:cast\()?key", capsys.readouterr().out
            )
        )
        == 2
    )


def test_empty_corpus_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (i, f"{fingerprint:016x}", component_id)
        for i, fingerprint, component_id in brute_force.near_duplicate_groups(
            sample_rows
        )
    ]
    assert to_multiset(queries.near_duplicates(spark, sample_dir)) == to_multiset(
        expected
    )
