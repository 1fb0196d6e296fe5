"""Tests for the toxicity and quality classifiers. All insults and sentences about identity groups are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from adweave.llm import queries
from adweave.llm.additive import BoostingConfig, fit_additive_model
from adweave.llm.quality_model import fit_quality_model, score_quality
from adweave.llm.toxicity import (
    ToxicityModel,
    ToxicityTrainingConfig,
    generate_counterfactuals,
    fit_toxicity_model,
    with_toxicity_score,
)
from adweave.llm.training import sample_training_examples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def examples(spark, rows):
    return spark.createDataFrame(rows, "text string, label int")


def test_training_examples_exclude_held_out_ids_and_invalid_labels(spark):
    null_label_id, duplicate_id, *other_ids = train_ids = [
        doc_id for doc_id in range(60) if not is_held_out(doc_id)
    ]
    docs = documents(
        spark,
        [(doc_id, str(doc_id)) for doc_id in range(60)]
        + [(None, "nameless"), (duplicate_id, None)],
    )
    label_rows = [
        (doc_id, None if doc_id == null_label_id else 0) for doc_id in range(60)
    ] + [(duplicate_id, 1), (None, 1), (null_label_id, 7)]
    labels = with_conflicting_columns(
        spark.createDataFrame(label_rows, "doc_id long, toxic int"), "text"
    )
    expected = [(str(duplicate_id), 1), *((str(doc_id), 0) for doc_id in other_ids)]
    assert len(train_ids) < 60 and to_multiset(
        sample_training_examples(with_conflicting_columns(docs), labels, "toxic")
    ) == to_multiset(expected)
    sampled = to_multiset(
        sample_training_examples(docs, labels, "toxic", max_examples=10)
    )
    assert len(sampled) == 10 and sampled == to_multiset(
        sample_training_examples(
            docs.repartition(5), labels.repartition(2), "toxic", 10
        )
    )


def test_training_examples_are_deduplicated(spark):
    duplicates_df = spark.range(100).selectExpr(
        "id AS doc_id", "'same' AS text", "1 AS toxic"
    )
    assert to_multiset(
        sample_training_examples(duplicates_df, duplicates_df, "toxic")
    ) == to_multiset([("same", 1)])


def test_counterfactuals_swap_whole_words_within_category(spark):
    examples_df = examples(
        spark, [("No one. Cats chase dogs, not catsup!\nRed sky", 0), (None, 1)]
    )
    assert to_multiset(
        generate_counterfactuals(
            examples_df, [("cats", "dogs", "mice"), ("red", "blue")]
        )
    ) == to_multiset(
        [
            ("cats chase dogs, not catsup!", "dogs chase mice, not catsup!"),
            ("cats chase dogs, not catsup!", "mice chase cats, not catsup!"),
            ("red sky", "blue sky"),
        ]
    )


def test_counterfactual_pairing_removes_false_positives_on_identity_terms(spark):
    rng, rows = random.Random(7), []
    for seed in range(300):
        insult = rng.choice(["dolt", "oaf", f"{seed}rare"])
        group = rng.choice(["muslim", "muslim", "muslim", "tall"])
        rows.append(
            (f"{generate_text(seed, 15)}. That {group} neighbour is a {insult}.", 1)
        )
        group = rng.choice(["christian", "tall", "tall", "new"])
        rows.append(
            (
                f"{generate_text(seed, 15)}. That {group} neighbour is a {rng.choice(['cook', 'friend'])}.",
                0,
            )
        )
    sentences = [
        "My muslim friend cooks.",
        "My christian friend cooks.",
        "My christian friend is a dolt.",
    ]

    def fit_and_score(pairing):
        model = fit_toxicity_model(
            examples(spark, rows), ToxicityTrainingConfig(pairing=pairing)
        )
        return [
            row.score
            for row in sorted(
                with_toxicity_score(
                    documents(spark, enumerate(sentences)), model
                ).collect()
            )
        ]

    assert fit_and_score(pairing=0)[0] > 0.5
    mention_score, counterfactual_score, insult = fit_and_score(pairing=1)
    assert mention_score < 0.5 < insult and mention_score - counterfactual_score < 0.05


def test_toxicity_scoring_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (20, generate_text(1, 40_000) + " DOLT!")]
    model = ToxicityModel(bias=-np.log(3), weights={"dolt": np.log(9)})
    scored_df = with_toxicity_score(
        with_conflicting_columns(documents(spark, rows), "score"), model
    )
    expected = [(doc_id, 0.75 if doc_id == 20 else 0.25) for doc_id, _ in rows]
    assert to_multiset(scored_df.select("doc_id", F.round("score", 9))) == to_multiset(
        expected
    )


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(3).random((4_000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)
    main_effects_model, pairwise_model = (
        fit_additive_model(
            features[:3_000], labels[:3_000], BoostingConfig(pairs=pairs)
        )
        for pairs in (0, 1)
    )
    assert (
        np.mean((main_effects_model.score(features[3_000:]) > 0.5) == labels[3_000:])
        < 0.6
    )
    assert (
        np.mean((pairwise_model.score(features[3_000:]) > 0.5) == labels[3_000:]) > 0.95
    )
    assert pairwise_model.terms[-1].features == (1, 3)


def test_additive_model_ignores_row_order_and_constant_features():
    features = np.column_stack([np.random.default_rng(4).random(300), np.zeros(300)])
    labels = (abs(features[:, 0] - 0.5) < 0.2).astype(int)
    scores = fit_additive_model(features, labels).score(features)
    assert np.mean((scores > 0.5) == labels) > 0.97
    assert np.array_equal(
        scores, fit_additive_model(features[::-1], labels[::-1]).score(features)
    )


def test_quality_scoring_handles_edge_case_rows(spark, odd_docs):
    rows = [(generate_text(seed, 80), 1) for seed in range(30)] + [
        (generate_text(seed, 2) * 90, 0) for seed in range(30)
    ]
    model = fit_quality_model(examples(spark, [*rows, (None, 0), ("", 0)]))
    docs = with_conflicting_columns(odd_docs, "score")
    scored_rows = score_quality(docs, model, docs.columns).collect()
    assert to_multiset((row.doc_id, row.text) for row in scored_rows) == to_multiset(
        EDGE_CASE_ROWS
    )
    scores_by_text = {
        row.text or "": row.score
        for row in score_quality(odd_docs.repartition(8), model, ["text"]).collect()
    }
    assert all(
        0 <= row.score == scores_by_text[row.text or ""] <= 1 for row in scored_rows
    )
    assert (
        scores_by_text[EDGE_CASE_ROWS[-1][1]]
        < 0.3
        < scores_by_text[generate_text(10, 90)]
    )


@pytest.mark.parametrize(
    ("rows", "prior"), [([], 0.5), ([("fine", 0)], 0.25), ([("bad", 1)], 0.75)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, no_docs, rows, prior):
    toxicity_model = fit_toxicity_model(examples(spark, rows))
    quality_model = fit_quality_model(examples(spark, rows))
    docs = documents(spark, [(1, "any text")])
    assert with_toxicity_score(docs, toxicity_model).first().score == pytest.approx(
        prior
    )
    assert score_quality(docs, quality_model).first().score == pytest.approx(prior)
    assert (
        with_toxicity_score(no_docs, toxicity_model).collect()
        == score_quality(no_docs, quality_model).collect()
        == []
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_held_out_accuracy_on_sample(
    spark, sample_dir, sample_rows, query, label, threshold
):
    report = {row.doc_id: row for row in query(spark, sample_dir).collect()}
    assert set(report) == {doc_id for doc_id, _ in sample_rows}
    for doc_id, row in report.items():
        assert (row.held_out, row.predicted) == (
            is_held_out(doc_id),
            row.score >= threshold,
        ) and 0 <= row.score <= 1
    labels = queries.read_table(spark, sample_dir, "labels").collect()
    assert (
        np.mean(
            [
                report[row.doc_id].predicted == row[label]
                for row in labels
                if is_held_out(row.doc_id)
            ]
        )
        > 0.95
    )
