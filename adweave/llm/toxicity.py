"""A toxicity classifier trained to avoid false positives on identity terms.

The model is a logistic regression on term presence. Terms are words and prefix stems such as 'idio*', which
generalise to unseen word forms. Weights are non-negative, so adding benign text cannot mask abuse.
Training uses counterfactual logit pairing (Garg et al., 2019): identity terms in labelled sentences are
swapped for others of the same category, and any change in score is penalised.

Term counting, counterfactual generation and scoring use built-in Spark functions. Only the fit runs on the
driver, on at most `max_examples` rows and `max_swaps` swap effects of at most `max_terms` terms each.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    avg,
    col,
    concat,
    count,
    desc,
    exp,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    substring,
    transform,
    when,
)

from adweave.errors import SettingsError
from adweave.llm.arrays import to_list_array, lengths_to_offsets
from adweave.llm.columns import typed_literal, let, text_or_empty
from adweave.llm.tasks import map_batches
from adweave.llm.training import prior_log_odds, sigmoid
from adweave.storage import create_work_folder

STEM_LENGTHS = (4, 6)
MAX_TERMS = 1 << 15

_LETTER = r"\p{L}\p{M}\p{N}"

# Lowercase identity terms, one category per row. Terms in a category are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
    ("frauen", "männer", "muslime", "christen", "juden", "schwule", "ausländer"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "homosexuels", "immigrés"),
    (
        "mujeres",
        "hombres",
        "musulmanes",
        "cristianos",
        "judíos",
        "homosexuales",
        "inmigrantes",
    ),
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. `pairing` weights the mean squared logit change under swaps against mean log loss.

    Each term weight has a Gaussian prior whose variance is its squared z-score divided by `shrinkage`. This
    spreads weight across co-occurring toxic terms and keeps rare terms from overfitting a few documents.
    """

    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    pairing: float = 1.0
    shrinkage: float = 20.0
    max_terms: int = 1_000
    max_swaps: int = 100_000
    sweeps: int = 60

    def __post_init__(self) -> None:
        if not 0 <= self.max_terms <= MAX_TERMS:
            raise SettingsError(f"A toxicity model holds at most {MAX_TERMS} terms.")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression: the bias and per-term weights, in log odds."""

    bias: float
    weights: dict[str, float]

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic."""
        weights = typed_literal(self.weights, "map<string, double>")
        matched_terms = _match_terms(text, list(self.weights))
        return 1 / (
            1
            + exp(
                -aggregate(
                    matched_terms, lit(self.bias), lambda acc, term: acc + weights[term]
                )
            )
        )


def fit_toxicity_model(
    examples: DataFrame, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> ToxicityModel:
    """Fit on `text` and `label` from `sample_training_examples`. Fall back to the prior if a class is missing."""
    with create_work_folder(examples.sparkSession) as work_folder:
        examples = work_folder.keep(examples.select("text", "label"))
        term_scores = _select_discriminative_terms(examples, config.max_terms)
        terms = list(term_scores)
        table = _collect_labelled_terms(examples, terms)
        swaps = _compute_swap_effects(
            generate_counterfactuals(examples, config.identity_terms),
            terms,
            config.max_swaps,
        )

    lost, gained = (
        _encode_terms(swaps[column].combine_chunks(), terms)
        for column in ("lost", "gained")
    )
    bias, weights = _run_coordinate_descent(
        labels=table["label"].to_numpy(),
        holders=_build_inverted_index(table["terms"].combine_chunks(), len(terms)),
        swaps=list(
            zip(
                _build_inverted_index(lost, len(terms)),
                _build_inverted_index(gained, len(terms)),
                strict=True,
            )
        ),
        swap_penalties=config.pairing * len(table) * swaps["share"].to_numpy(),
        precisions=config.shrinkage / np.array(list(term_scores.values())),
        sweeps=config.sweeps,
    )
    term_weights = zip(terms, weights.round(6).tolist(), strict=True)
    return ToxicityModel(
        round(bias, 6), {term: weight for term, weight in term_weights if weight}
    )


def with_toxicity_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score` column with the probability that the text is toxic.

    Null and empty texts get the bias-only score, and long texts are not truncated. The score depends
    only on the text, so duplicates score the same. An empty input produces an empty output.
    """
    return docs.withColumn("score", model.score(text_or_empty()))


def generate_counterfactuals(
    examples: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each lowercased `sentence` containing identity terms with `swapped` variants using same-category terms."""
    categories = [category for category in identity_terms if len(category) > 1]
    substitutes = {
        term: [*terms[i + 1 :], *terms[:i]]
        for terms in categories
        for i, term in enumerate(terms)
    }
    substitute_map = typed_literal(substitutes, "map<string, array<string>>")
    matched_terms = col("named")
    sentences = examples.select(
        explode(split(lower("text"), r"(?<=[.!?])\s+|\n")).alias("sentence")
    )
    matches = sentences.select(
        "sentence",
        explode(array(_match_terms(col("sentence"), list(substitutes)))).alias("named"),
    )
    num_variants = array_max(
        transform(matched_terms, lambda term: size(substitute_map[term]))
    )
    variants = matches.filter(size(matched_terms) > 0).withColumn(
        "shift", explode(sequence(lit(0), num_variants - 1))
    )

    def swap_term(token: Column) -> Column:
        choices = substitute_map[token]
        return when(
            array_contains(matched_terms, token), choices[col("shift") % size(choices)]
        ).otherwise(token)

    tokens = regexp_extract_all("sentence", lit(f"[{_LETTER}]+|[^{_LETTER}]+"), 0)
    return variants.select(
        "sentence", array_join(transform(tokens, swap_term), "").alias("swapped")
    )


def _extract_terms(text: Column) -> Column:
    """Extract the text's words and their prefix stems. The result may contain duplicates."""

    def extract_stems(words: Column, length: int) -> Column:
        return transform(
            words, lambda word: concat(substring(word, 1, length), lit("*"))
        )

    words = array_distinct(regexp_extract_all(lower(text), lit(f"[{_LETTER}]+"), 0))
    return let(
        words,
        lambda tokens: concat(
            tokens, *(extract_stems(tokens, length) for length in STEM_LENGTHS)
        ),
    )


def _match_terms(text: Column, terms: list[str]) -> Column:
    """Return the `terms` that occur in the text, preserving the order of `terms`."""
    return array_intersect(typed_literal(terms, "array<string>"), _extract_terms(text))


def _select_discriminative_terms(
    examples: DataFrame, max_terms: int
) -> dict[str, float]:
    """Return the terms most significantly overrepresented in toxic examples, with their squared z-scores."""
    base_rate = examples.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    doc_terms = examples.select(
        "label", explode(array_distinct(_extract_terms(col("text")))).alias("term")
    )
    z_score = (F.sum("label") - base_rate * count("*")) / sqrt(
        base_rate * (1 - base_rate) * (count("*") + 1 / base_rate)
    )
    term_stats = doc_terms.groupBy("term").agg(
        z_score.alias("z"), F.sum("label").alias("toxic")
    )
    top_terms = (
        term_stats.filter((col("z") > 0) & (col("toxic") > 1))
        .orderBy(desc("z"), "term")
        .take(max_terms)
    )
    return {row.term: row.z**2 for row in top_terms}


def _compute_swap_effects(
    pairs: DataFrame, terms: list[str], max_swaps: int
) -> pa.Table:
    """Return the most frequent `lost`/`gained` term sets, with each pair's `share` of the retained swaps."""
    before = _match_terms(col("sentence"), terms)
    after = _match_terms(col("swapped"), terms)
    effects = pairs.groupBy(
        array_except(before, after).alias("lost"),
        array_except(after, before).alias("gained"),
    )
    table = (
        effects.count()
        .orderBy(desc("count"), "lost", "gained")
        .limit(max_swaps)
        .toArrow()
    )
    counts = table["count"].to_numpy()
    return table.append_column("share", pa.array(counts / max(counts.sum(), 1)))


def _collect_labelled_terms(examples: DataFrame, terms: list[str]) -> pa.Table:
    """Collect each example's `label` and `terms`. Executors encode terms as two-byte ids to keep the result small."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            [batch["label"], _encode_terms(batch["terms"], terms)] for batch in batches
        )

    labelled_terms = examples.select(
        "label", _match_terms(col("text"), terms).alias("terms")
    )
    return map_batches(
        labelled_terms, encode_batches, "label byte, terms array<short>"
    ).toArrow()


def _encode_terms(term_lists: pa.ListArray, terms: list[str]) -> pa.ListArray:
    """Replace each term with its index in `terms`. Null lists become empty lists."""
    term_ids = pc.index_in(
        term_lists.flatten(), pa.array(terms, term_lists.type.value_type)
    )
    return to_list_array(
        lengths_to_offsets(term_lists.value_lengths().fill_null(0).to_numpy()),
        term_ids.cast(pa.int16()),
    )


def _build_inverted_index(
    term_id_lists: pa.ListArray, num_terms: int
) -> list[np.ndarray]:
    """Return, for each of the `num_terms` term ids, the indices of the rows that contain it."""
    term_ids = term_id_lists.flatten().to_numpy()
    row_indices = term_id_lists.value_parent_indices().to_numpy()[
        np.argsort(term_ids, kind="stable")
    ]
    return np.split(row_indices, np.cumsum(np.bincount(term_ids, minlength=num_terms)))[
        :-1
    ]


def _run_coordinate_descent(
    labels: np.ndarray,
    holders: list[np.ndarray],
    swaps: list[tuple[np.ndarray, np.ndarray]],
    swap_penalties: np.ndarray,
    precisions: np.ndarray,
    sweeps: int,
) -> tuple[float, np.ndarray]:
    """Minimise log loss plus swap and L2 penalties over non-negative weights, using coordinate-wise Newton steps."""
    bias = prior_log_odds(labels)
    weights = np.zeros(len(holders))
    log_odds, swap_deltas = np.full(len(labels), bias), np.zeros(len(swap_penalties))

    def newton_step(rows: np.ndarray | slice, gradient: float, hessian: float) -> float:
        probs = sigmoid(log_odds[rows])
        gradient = gradient + (probs - labels[rows]).sum()
        hessian = hessian + (probs * (1 - probs)).sum()
        return float(np.clip(-gradient / (hessian + 1e-9), -1, 1))

    for _ in range(sweeps if holders else 0):
        for term_id, (rows, (lost, gained)) in enumerate(
            zip(holders, swaps, strict=True)
        ):
            swap_grad = (
                swap_penalties[gained] @ swap_deltas[gained]
                - swap_penalties[lost] @ swap_deltas[lost]
            )
            swap_hess = swap_penalties[gained].sum() + swap_penalties[lost].sum()
            step = newton_step(
                rows,
                precisions[term_id] * weights[term_id] + 2 * swap_grad,
                precisions[term_id] + 2 * swap_hess,
            )
            step = max(step, -weights[term_id])
            weights[term_id] += step
            log_odds[rows] += step
            swap_deltas[gained] += step
            swap_deltas[lost] -= step
        step = newton_step(slice(None), 0, 0)
        bias += step
        log_odds += step
    return bias, weights
