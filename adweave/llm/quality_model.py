"""Document quality classifier based on language-agnostic text statistics."""

import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from adweave.llm.additive import AdditiveModel, BoostingConfig, fit_additive_model
from adweave.llm.arrays import NOT_SPACE, TextBatch, WordBatch, to_list_array
from adweave.llm.tasks import map_texts

# Each class defines one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": string.whitespace.encode(),
    "stops": b".?",
    "exclamations": b"!",
    "commas": b",;:",
    "symbols": b"#*$%&|<>=_~^{}[]\\",
}
FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "repeated_words",
    "repeated_word_pairs",
    "commonest_word",
    "log_words_per_line",
    "repeated_lines",
)

_NOT_NEWLINE = np.arange(256) != ord("\n")


def fit_quality_model(
    examples: DataFrame, boosting: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model on the `text` and `label` columns from `sample_training_examples`.

    `FEATURES` are extracted on the executors, so the text is never collected to the driver.
    """

    def featurize(texts: TextBatch) -> list:
        return [
            to_list_array(
                np.arange(len(texts) + 1) * len(FEATURES),
                extract_text_features(texts).ravel(),
            )
        ]

    table = map_texts(
        examples, featurize, "features array<double>", ["label"]
    ).toArrow()
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, table["label"].to_numpy(), boosting)


def score_quality(
    docs: DataFrame, model: AdditiveModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `carry` passthrough columns and `score`, the probability that the text is high quality.

    Null and empty texts have all-zero features, and long texts are not truncated. The score depends only
    on the text, so duplicates score the same. Empty input returns no rows, and a `score` in `carry` is overwritten.
    """
    return map_texts(
        docs,
        lambda texts: [model.score(extract_text_features(texts))],
        "score double",
        carry,
    )


def extract_text_features(texts: TextBatch) -> np.ndarray:
    """Return one row of `FEATURES` per text, with counts normalized by its number of bytes, words or lines."""
    n_docs = len(texts)
    words = texts.split(NOT_SPACE)
    lines = texts.split(_NOT_NEWLINE)
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    word_lengths = words.stops - words.starts
    word_doc_idx = np.repeat(np.arange(n_docs), n_words)

    def average_per_word(doc_idx: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx, weights, n_docs) / np.maximum(n_words, 1)

    distinct_words, word_ids, word_counts = np.unique(
        _within_text(words), return_inverse=True, return_counts=True
    )
    distinct_word_doc_idx = distinct_words >> 32
    max_word_repeats = np.zeros(n_docs, np.int64)
    np.maximum.at(max_word_repeats, distinct_word_doc_idx, word_counts - 1)
    bigrams, bigram_counts = np.unique(
        (word_ids[:-1] << 32 | word_ids[1:])[np.diff(word_doc_idx) == 0],
        return_counts=True,
    )
    distinct_lines, line_counts = np.unique(_within_text(lines), return_counts=True)

    features = _compute_byte_class_ratios(texts) | {
        "log_words": np.log1p(n_words),
        "word_length": average_per_word(word_doc_idx, word_lengths),
        "short_words": average_per_word(word_doc_idx, word_lengths <= 3),
        "repeated_words": average_per_word(distinct_word_doc_idx, word_counts - 1),
        "repeated_word_pairs": average_per_word(
            distinct_word_doc_idx[bigrams >> 32], bigram_counts - 1
        ),
        "commonest_word": max_word_repeats / np.maximum(n_words, 1),
        "log_words_per_line": np.log1p(n_words / np.maximum(n_lines, 1)),
        "repeated_lines": np.bincount(distinct_lines >> 32, line_counts - 1, n_docs)
        / np.maximum(n_lines, 1),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _compute_byte_class_ratios(texts: TextBatch) -> dict[str, np.ndarray]:
    bin_idx = np.repeat(np.arange(len(texts)) * 256, texts.lengths) + texts.data
    counts = np.bincount(bin_idx, minlength=256 * len(texts)).reshape(-1, 256)
    sizes = np.maximum(texts.lengths, 1)
    return {
        name: counts[:, list(class_bytes)].sum(axis=1) / sizes
        for name, class_bytes in BYTE_CLASSES.items()
    }


def _within_text(words: WordBatch) -> np.ndarray:
    """Return a composite key per word: the text index in the high 32 bits and the dictionary id in the low 32."""
    doc_idx = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    return doc_idx << 32 | words.values.dictionary_encode().indices.to_numpy()
