from pyspark.sql.functions import raise_error

from adweave.llm import queries
from adweave.llm.quality_rules import (
    QUALITY_RULES,
    QualityRule,
    RuleEstimate,
    estimate_rules,
    first_rejection_reason,
    order_rules,
    filter_by_quality_rules,
    with_text_counts,
    with_verdicts,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_TEXT = generate_text(1, 100)
# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(2, 19),
    "repeated_words": generate_text(3, 30).replace("\n", " ") * 2,
    "repeated_lines": "\nmenu\nhome\n".join(
        generate_text(seed, 9).replace("\n", " ") for seed in range(10)
    ),
    "symbols": CLEAN_TEXT.replace(" ", "## "),
    "capitals": CLEAN_TEXT.upper(),
    "word_length": " ".join(
        generate_text(seed, 12).replace(" ", "").replace("\n", "") for seed in range(30)
    ),
    "not_words": CLEAN_TEXT.replace(" ", " -- "),
}


def test_each_rule_rejects_its_target_text_regardless_of_order(spark):
    expected = {text: name for name, text in LOW_QUALITY_TEXTS.items()} | {
        CLEAN_TEXT: None,
        generate_text(2, 20): None,
    }
    docs = documents(spark, enumerate(expected))
    for rules in (QUALITY_RULES, QUALITY_RULES[::-1]):
        assert (
            dict(docs.select("text", first_rejection_reason(rules)).collect())
            == expected
        )


def test_rules_short_circuit_after_first_rejection(spark):
    rules = [
        QUALITY_RULES[0],
        QualityRule("never", lambda text, words: raise_error(text).isNull()),
    ]
    assert (
        documents(spark, [(1, "short")])
        .select(first_rejection_reason(rules))
        .first()[0]
        == "too_short"
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rule_stats = {
        "slow": (0.5, 10),
        "idle": (0, 2),
        "idle_and_cheap": (0, 1),
        "cheap": (0.1, 1),
        "best": (0.4, 2),
    }
    ordered_rules = order_rules(
        [
            RuleEstimate(QualityRule(name, QUALITY_RULES[0].rejects), *rule_stats[name])
            for name in rule_stats
        ]
    )
    assert [rule.name for rule in ordered_rules] == [
        "best",
        "cheap",
        "slow",
        "idle_and_cheap",
        "idle",
    ]

    estimates = estimate_rules(
        documents(spark, enumerate(["a", "b", "c", CLEAN_TEXT])), QUALITY_RULES[:2]
    )
    assert [estimate.rejected_share for estimate in estimates] == [0.75, 0]
    assert all(estimate.seconds > 0 for estimate in estimates)


def test_text_counts_match_brute_force_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a " * 8),
        (21, "a " * 9),
        (22, "x\n \nx\n \nx \n#<>"),
        (23, f"{CLEAN_TEXT} and {CLEAN_TEXT[:90]}"),
    ]
    counts_df = with_text_counts(
        with_conflicting_columns(documents(spark, rows), "N_WORDS")
    )
    assert to_multiset(counts_df.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (i, *brute_force.compute_text_counts(text)) for i, text in rows
    )


def test_verdicts_and_filter_handle_edge_case_rows(odd_docs, no_docs):
    docs = with_conflicting_columns(odd_docs, "kept")
    valid_rows = EDGE_CASE_ROWS[5:11]
    assert to_multiset(
        with_verdicts(docs).select("doc_id", "text", "kept")
    ) == to_multiset((*row, row in valid_rows) for row in EDGE_CASE_ROWS)
    assert to_multiset(
        filter_by_quality_rules(docs).select("doc_id", "text", "kept")
    ) == to_multiset((*row, "theirs") for row in valid_rows)
    assert with_verdicts(no_docs).collect() == []


def test_quality_report_matches_brute_force_and_labels_on_sample(
    spark, sample_dir, sample_rows
):
    report = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    expected = [
        (doc_id, *brute_force.compute_text_counts(text)) for doc_id, text in sample_rows
    ]
    assert to_multiset(row[:6] for row in report.values()) == to_multiset(expected)
    for row in report.values():
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = queries.read_table(spark, sample_dir, "labels").collect()
    label_matches = [
        report[row.doc_id].kept == row.quality
        for row in labels
        if not report[row.doc_id].base_failed
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)
