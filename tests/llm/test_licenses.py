"""Tests for license detection. The notices are modified and embedded in synthetic documents."""

import sys

import pytest
from pyspark.sql.functions import col

from adweave.errors import SettingsError
from adweave.llm import queries
from adweave.llm.columns import extract_lowercase_words
from adweave.llm.license_templates import (
    NOTICE_TEMPLATES,
    LicenseTemplate,
    exact_match_template,
)
from adweave.llm.licenses import (
    compute_idf_weights,
    build_rare_word_index,
    with_licenses,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

FAMILIES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def find_family_mentions(text):
    words = brute_force.split_normalized_words(text)
    phrases = [
        (pos, phrase)
        for size in (2, 3)
        for pos, phrase in enumerate(brute_force.sliding_windows(words, size))
    ]
    family_by_pos = {
        pos: FAMILIES[phrase] for pos, phrase in phrases if phrase in FAMILIES
    }
    labels = ",".join(sorted(set(family_by_pos.values())))
    return (
        len(words),
        len(family_by_pos),
        min(family_by_pos, default=None),
        max(family_by_pos, default=None),
        labels,
    )


def assert_reports_mentions(spark, data_dir, rows):
    report = queries.license_mentions(spark, data_dir).collect()
    assert to_multiset(row[:6] for row in report) == to_multiset(
        (doc_id, *find_family_mentions(text)) for doc_id, text in rows
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    mit_notice = NOTICE_TEMPLATES[0].text
    expected = {
        f"{generate_text(1, 50)} {mit_notice}. {generate_text(2, 50)}": ["mit"],
        " * " + mit_notice.upper().replace(", ", ",\n * "): ["mit"],
        mit_notice.replace("any person", "any natural or legal person").replace(
            "files", "pages"
        ): ["mit"],
        mit_notice.replace("is hereby granted", "is hereby not granted"): [],
        " ".join(sorted(mit_notice.split())): [],
        "Permission is hereby granted to deal without restriction": [],
        "GNU Lesser General Public License or CC BY-NC 4.0": [
            "cc-by-nc",
            "gpl",
            "lgpl",
        ],
        "Kaffee mit Milch, license plates and general public transport": [],
    }
    expected |= {notice.text: [notice.label] for notice in NOTICE_TEMPLATES}
    labeled_rows = with_licenses(documents(spark, enumerate(expected))).collect()
    assert {row.text: row.labels for row in labeled_rows} == expected
    assert [0.75 <= row.score < 1 for row in labeled_rows if "pages" in row.text] == [
        True
    ]


def test_templates_are_indexed_by_rarest_words(spark):
    docs = documents(
        spark,
        enumerate(["mit dir", "mit ihm mit ihr", "the license", "the end", "the MIT"]),
    )
    weights = compute_idf_weights(docs, ["license", "mit", "the", "unseen"])
    assert weights["unseen"] > weights["license"] > weights["mit"] == weights["the"] > 0
    index = build_rare_word_index(
        [exact_match_template("mit", "the MIT License")], weights
    )
    assert index == {"license": [{"template": 0, "offset": 2}]}


def test_license_mentions_match_brute_force_on_edge_cases(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "MIT License " * 3_000),
        (21, generate_text(1, 30_000) + "apache_LICENSE"),
        (22, "license mit"),
    ]
    rows += [
        (23, "mit licenseé MİT license"),
        (24, "public license; General\nPublic-License"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "matches", "Score", "labels", "base"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_reports_mentions(spark, str(tmp_path), rows)


def test_ascii_templates_use_fast_path(odd_docs, capsys):
    with_licenses(odd_docs).explain()
    plan = capsys.readouterr().out
    assert (
        "translate(" not in plan and r"\x00-" not in plan and "arrays_overlap(" in plan
    )


def test_unicode_lowercasing_preserves_ascii_words_and_positions(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        " A".join(characters[start : start + 10_000])
        for start in range(0, len(characters), 10_000)
    ]

    def mask_non_ascii_words(words):
        return [word if word.isascii() else None for word in words]

    words_by_id = dict(
        documents(spark, enumerate(texts))
        .select("doc_id", extract_lowercase_words(col("text"), ["a"]))
        .collect()
    )
    for doc_id, text in enumerate(texts):
        assert mask_non_ascii_words(words_by_id[doc_id]) == mask_non_ascii_words(
            brute_force.split_normalized_words(text)
        )


def test_detects_license_names_with_turkish_locale_and_invalid_utf8(spark):
    # The invalid UTF-8 is synthetic test data.
    texts = [
        "MIT LICENSE é".encode(),
        "MİT LICENSE".encode(),
        b"\xe2\x84 MIT License \xf0",
        b"MIT\xff License",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text binary")
    locale = spark._jvm.com.ibm.icu.util.ULocale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr_TR"))
    try:
        actual = {
            row.doc_id: (row.n_words, row.labels)
            for row in with_licenses(docs).collect()
        }
    finally:
        locale.setDefault(original_locale)
    assert actual == {0: (3, ["mit"]), 1: (2, []), 2: (4, ["mit"]), 3: (2, [])}


def test_matching_is_case_insensitive_for_ascii_only(spark):
    expected = {
        "LICENCE État": ["etalab"],
        "licence état": [],
        "licence etat": [],
        "": [],
        None: [],
    }
    labeled_df = with_licenses(
        documents(spark, enumerate(expected)),
        [exact_match_template("etalab", "Licence État")],
    )
    assert {row.text: row.labels for row in labeled_df.collect()} == expected


def test_handles_empty_corpus_and_rejects_invalid_template(no_docs):
    assert with_licenses(no_docs).collect() == []
    with pytest.raises(SettingsError):
        LicenseTemplate("own", "some words", ("other words",))


def test_license_mentions_match_brute_force_on_sample(spark, sample_dir, sample_rows):
    assert_reports_mentions(spark, sample_dir, sample_rows)
