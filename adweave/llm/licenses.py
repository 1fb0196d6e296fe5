"""Detect license names and notices using a positional index of their rarest words.

A first pass computes the document frequency of each template word. Each template is then indexed by
enough of its highest-IDF words that any match must contain at least one. Each occurrence of an indexed
word in a document yields a candidate start position. The template's other postings are intersected
with the document at their relative positions, and its key phrases are verified.

Only built-in Spark functions are used. The index is a literal proportional in size to the templates,
and only the first-pass counts are shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    arrays_overlap,
    coalesce,
    equal_null,
    exists,
    explode,
    flatten,
    forall,
    get,
    lit,
    map_keys,
    pmod,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from adweave.errors import SettingsError
from adweave.llm.columns import (
    typed_literal,
    extract_lowercase_words,
    indices,
    let,
    total,
    text_or_empty,
    with_struct_fields,
)
from adweave.llm.license_templates import TEMPLATES, LicenseTemplate, split_words

_POSTINGS_TYPE = "array<struct<word: string, offset: int, weight: long>>"
_TEMPLATES_TYPE = (
    "array<struct<label: string, min_coverage: double, weight: long, shifts: array<int>, "
    f"postings: {_POSTINGS_TYPE}, key_phrases: array<{_POSTINGS_TYPE}>>>"
)


def with_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Add `n_words`, license `matches`, their distinct sorted `labels`, and `score` (the highest coverage, or 0).

    Each match has its `template` index, its `label`, the zero-based word offset of the template's `start`,
    and its `coverage`. A notice with inserted words can match at several nearby offsets.

    Null and empty texts have no words or matches, and long texts are searched in full. Each row is
    scanned independently of its id. Existing columns are preserved unless they share a name with one
    of the four output columns. Empty input yields empty output.
    """
    if not templates:
        raise SettingsError("A licence scan needs at least one template.")
    vocabulary = sorted(
        {word for template in templates for word in split_words(template.text)}
    )
    weights = compute_idf_weights(docs, vocabulary)

    def summarize_matches(words: Column, matches: Column) -> Column:
        labels = sort_array(array_distinct(matches["label"]))
        max_coverage = array_max(matches["coverage"])
        return struct(
            size(words).cast("long"), matches, labels, coalesce(max_coverage, lit(0.0))
        )

    def scan(words: Column) -> Column:
        return let(
            _match_templates(words, templates, weights),
            lambda matches: summarize_matches(words, matches),
        )

    scan_result = let(extract_lowercase_words(text_or_empty(), vocabulary), scan)
    return with_struct_fields(
        docs, scan_result, ["n_words", "matches", "labels", "score"]
    )


def compute_idf_weights(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """Compute each word's inverse document frequency over `docs`, scaled by 1000 and with a minimum of 1."""
    matched_words = array_intersect(
        extract_lowercase_words(text_or_empty(), vocabulary),
        typed_literal(vocabulary, "array<string>"),
    )
    doc_frequencies = dict(
        docs.select(explode(matched_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    n_docs = docs.count()
    return {
        word: 1
        + round(1000 * math.log((n_docs + 1) / (doc_frequencies.get(word, 0) + 0.5)))
        for word in vocabulary
    }


def build_rare_word_index(
    templates: Sequence[LicenseTemplate], weights: Mapping[str, int]
) -> dict[str, list[dict]]:
    """Build an inverted index from rare words to (`template`, `offset`) postings. Earlier words win ties in weight."""
    index = defaultdict(list)
    for template_id, template in enumerate(templates):
        words = split_words(template.text)
        total_weight = unindexed_weight = sum(weights[word] for word in words)
        for offset, word in sorted(
            enumerate(words), key=lambda posting: -weights[posting[1]]
        ):
            if unindexed_weight / total_weight >= template.min_coverage:
                index[word].append({"template": template_id, "offset": offset})
                unindexed_weight -= weights[word]
    return dict(index)


def _match_templates(
    words: Column, templates: Sequence[LicenseTemplate], weights: Mapping[str, int]
) -> Column:
    templates_literal = typed_literal(
        [_template_to_dict(template, weights) for template in templates],
        _TEMPLATES_TYPE,
    )

    def verify_candidate(candidate: Column) -> Column:
        template_id = pmod(candidate, lit(1 << 32)).cast("int")
        start = shiftright(candidate, 32).cast("int")
        template = templates_literal[template_id]

        def matches_at(posting: Column, shift: Column) -> Column:
            return equal_null(
                get(words, start + posting["offset"] + shift), posting["word"]
            )

        def matches_within_slack(posting: Column) -> Column:
            return exists(template["shifts"], lambda shift: matches_at(posting, shift))

        def matches_phrase(phrase: Column) -> Column:
            return exists(
                template["shifts"],
                lambda shift: forall(
                    phrase, lambda posting: matches_at(posting, shift)
                ),
            )

        def build_match(coverage: Column) -> Column:
            fields = {
                "template": template_id,
                "label": template["label"],
                "start": start.cast("long"),
                "coverage": coverage,
            }
            is_match = (coverage >= template["min_coverage"]) & forall(
                template["key_phrases"], matches_phrase
            )
            return when(
                is_match, struct(*(value.alias(name) for name, value in fields.items()))
            )

        return let(
            total(F.filter(template["postings"], matches_within_slack)["weight"])
            / template["weight"],
            build_match,
        )

    return array_compact(
        transform(
            _find_candidate_alignments(
                words, build_rare_word_index(templates, weights)
            ),
            verify_candidate,
        )
    )


def _find_candidate_alignments(
    words: Column, index: Mapping[str, list[dict]]
) -> Column:
    """Return the distinct candidate alignments for the indexed words, each packed as start * 2^32 + template."""
    postings = typed_literal(
        index, "map<string, array<struct<template: long, offset: long>>>"
    )

    def get_candidates(position: Column) -> Column:
        return transform(
            postings[words[position]],
            lambda posting: shiftleft(position - posting["offset"], 32)
            + posting["template"],
        )

    # Spark evaluates the lambda in interpreted mode for every word, so skip documents with no indexed words.
    scan_length = when(
        arrays_overlap(words, map_keys(postings)), size(words)
    ).otherwise(0)
    positions = F.filter(
        indices(scan_length), lambda position: words[position].isin(list(index))
    )
    return sort_array(array_distinct(flatten(transform(positions, get_candidates))))


def _template_to_dict(template: LicenseTemplate, weights: Mapping[str, int]) -> dict:
    def build_postings(text: str, start_offset: int) -> list[dict]:
        return [
            {"word": word, "offset": offset, "weight": weights[word]}
            for offset, word in enumerate(split_words(text), start_offset)
        ]

    return {
        "label": template.label,
        "min_coverage": float(template.min_coverage),
        "weight": sum(weights[word] for word in split_words(template.text)),
        "shifts": sorted(range(-template.slack, template.slack + 1), key=abs),
        "postings": build_postings(template.text, 0),
        "key_phrases": [
            build_postings(phrase, template.offset_of(phrase))
            for phrase in template.key_phrases
        ],
    }
