"""Rule-based quality filtering with cost-based rule ordering.

Each rule's runtime and rejection rate are measured on a sample. The rules are then combined into one
CASE expression in descending order of rejections per second, so evaluation short-circuits at the first
rule that rejects a document. The sample affects only the rule order, never which documents are kept.
The rules use only built-in Spark functions and require no shuffle.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from adweave.llm.columns import (
    NON_WHITESPACE_PATTERN,
    indices,
    let,
    split_on_whitespace,
    total,
    text_or_empty,
    with_struct_fields,
)
from adweave.storage import create_work_folder

REPEAT_WINDOW = 8
SAMPLE_ROWS = 2_000
TIMER_RESOLUTION = 0.001


def word_chars(words: Column) -> Column:
    """Count the code points across all words."""
    return length(array_join(words, "")).cast("long")


def count_matching_chars(text: Column, character_class: str) -> Column:
    """Count the characters in the text that match a regex character class."""
    return length(regexp_replace(text, f"[^{character_class}]+", "")).cast("long")


def symbols(text: Column) -> Column:
    """Count the symbols commonly used in markup and decoration."""
    return count_matching_chars(text, "#*$%&|<>")


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain a non-whitespace character."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN))


def repeats_in(values: Column) -> Column:
    """Count the duplicate elements in an array, excluding first occurrences."""
    return _size(values) - _size(array_distinct(values))


def repeated_words(words: Column) -> Column:
    """Count the words covered by any n-gram of `REPEAT_WINDOW` words that occurs more than once in the text.

    A hash-based precheck rules out most texts. For the rest, the n-grams are sorted to find exact duplicates.
    """

    def build_ngram(start: Column) -> Column:
        ngram_text = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(ngram_text.alias("words"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, index - 1)["words"],
                get(sorted_ngrams, index + 1)["words"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
            )
        )

    ngrams = transform(indices(size(words) - (REPEAT_WINDOW - 1)), build_ngram)
    exact_count = let(
        let(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return when(
        _count_repeated_windows(words, REPEAT_WINDOW) > 0, exact_count
    ).otherwise(0)


def _count_repeated_windows(
    ngrams: Column, target_size: int, current_size: int = 1
) -> Column:
    """Count duplicate n-gram hashes, hashing pairs of `current_size`-word n-grams until they span `target_size` words."""
    if current_size == target_size:
        return repeats_in(ngrams)
    step = min(current_size, target_size - current_size)
    count = greatest(size(ngrams) - step, lit(0))
    pair_hashes = zip_with(
        F.slice(ngrams, 1, count),
        F.slice(ngrams, step + 1, count),
        lambda a, b: xxhash64(a, b),
    )
    return let(
        pair_hashes,
        lambda hashes: _count_repeated_windows(
            hashes, target_size, current_size + step
        ),
    )


def _size(values: Column) -> Column:
    return size(values).cast("long")


def _has_mostly_repeated_words(words: Column) -> Column:
    """Check for excessive n-gram repetition, using a cheap upper bound to short-circuit on most texts.

    Repeated n-grams cover fewer than three words per duplicate bigram.
    """
    may_be_repetitive = is_too_repetitive(
        3 * _count_repeated_windows(words, 2), _size(words)
    )
    return may_be_repetitive & is_too_repetitive(repeated_words(words), _size(words))


def _has_mostly_repeated_lines(lines: Column) -> Column:
    return 2 * repeats_in(lines) >= greatest(_size(lines), lit(4))


def _count_non_alphanumeric_words(words: Column) -> Column:
    return _size(F.filter(words, lambda word: ~word.rlike(r"[\p{L}\p{N}]")))


@dataclass(frozen=True)
class QualityRule:
    """A named predicate for dropping documents. `rejects` takes the text and its words; null is treated as false."""

    name: str
    rejects: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and runtime in seconds on a sample, excluding word-splitting overhead."""

    rule: QualityRule
    rejected_share: float
    seconds: float


def is_too_short(n_words: Column) -> Column:
    """Return whether a text has fewer than 20 words."""
    return n_words < 20


def is_too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    """Return whether repeated n-grams cover more than 30 percent of a text's words."""
    return 100 * n_repeat_words > 30 * n_words


QUALITY_RULES = (
    QualityRule("too_short", lambda text, words: is_too_short(_size(words))),
    QualityRule(
        "repeated_words", lambda text, words: _has_mostly_repeated_words(words)
    ),
    QualityRule(
        "repeated_lines",
        lambda text, words: let(non_blank_lines(text), _has_mostly_repeated_lines),
    ),
    QualityRule("symbols", lambda text, words: 10 * symbols(text) > _size(words)),
    QualityRule(
        "capitals",
        lambda text, words: 2 * count_matching_chars(text, r"\p{Lu}")
        > word_chars(words),
    ),
    QualityRule(
        "word_length",
        lambda text, words: ~try_divide(word_chars(words), _size(words)).between(2, 20),
    ),
    QualityRule(
        "not_words",
        lambda text, words: 10 * _count_non_alphanumeric_words(words)
        > 3 * _size(words),
    ),
)


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the quality rules. All counts are 0 for null or empty text.

    The columns are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`.
    """
    text = text_or_empty()

    def build_counts(words: Column) -> Column:
        n_dup_lines = let(non_blank_lines(text), repeats_in)
        return struct(
            _size(words),
            word_chars(words),
            symbols(text),
            n_dup_lines,
            repeated_words(words),
        )

    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return with_struct_fields(
        docs, let(split_on_whitespace(text), build_counts), count_columns
    )


def estimate_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Profile each rule independently on a uniform sample of about `sample_rows` documents."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    with create_work_folder(docs.sparkSession) as folder:
        sample_df = folder.keep(
            docs.select(text_or_empty().alias("text"))
            .sample(fraction, seed=0)
            .repartition(4)
        )
        sample_size = max(sample_df.count(), 1)

        def profile_rule(rule: QualityRule) -> tuple[int, float]:
            rejected_count_df = sample_df.select(
                F.count(first_rejection_reason([rule]))
            )
            start_time = time.perf_counter()
            return rejected_count_df.first()[0], time.perf_counter() - start_time

        baseline_rule = QualityRule("none", lambda text, words: size(words) < 0)
        overhead = min(profile_rule(baseline_rule)[1] for _ in range(2))
        profiles = [(rule, *profile_rule(rule)) for rule in rules]
    return [
        RuleEstimate(rule, n / sample_size, max(seconds - overhead, TIMER_RESOLUTION))
        for rule, n, seconds in profiles
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[QualityRule]:
    """Sort rules by descending rejections per second, breaking ties by lower runtime and then input order."""
    ranked = sorted(
        estimates,
        key=lambda estimate: (
            -estimate.rejected_share / estimate.seconds,
            estimate.seconds,
        ),
    )
    return [estimate.rule for estimate in ranked]


def with_verdicts(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `kept` (true if the text passes every rule) and `rejected_by` (the first rule that rejects it).

    Rule order depends on timings, so `rejected_by` can vary between runs when a text fails several
    rules. `kept` is deterministic. Null and empty texts count as too short, and long texts are not
    truncated. Rows are evaluated independently, regardless of id. Existing `kept` and `rejected_by`
    columns are overwritten and all others are preserved. Empty input returns no rows.
    """
    rejection_reason = first_rejection_reason(
        order_rules(estimate_rules(docs, rules, sample_rows))
    )
    return with_struct_fields(
        docs,
        let(rejection_reason, lambda name: struct(name.isNull(), name)),
        ["kept", "rejected_by"],
    )


def filter_by_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that `with_verdicts` would mark as kept, with all columns unchanged."""
    return docs.filter(
        first_rejection_reason(
            order_rules(estimate_rules(docs, rules, sample_rows))
        ).isNull()
    )


def first_rejection_reason(rules: Sequence[QualityRule]) -> Column:
    """Return the name of the first rule that rejects `text`, or null. Later rules are not evaluated."""
    text = text_or_empty()

    def build_case_expr(words: Column) -> Column:
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in rules:
            case_expr = case_expr.when(rule.rejects(text, words), rule.name)
        return case_expr

    return let(split_on_whitespace(text), build_case_expr)
