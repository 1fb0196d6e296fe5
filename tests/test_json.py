"""Tests for JSON parsing and validation. All inputs are synthetic, and many are intentionally malformed."""

import json
from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, inline, lit

from adweave import CAMPAIGN_JSON, SHOPPING_JSON
from adweave.functions.json_text import (
    cast_json_value,
    infer_field_types,
    parse_records,
)
from adweave.operators.json_records import (
    validate_records,
    get_valid_records,
    get_rejected_rows,
)
from adweave.operators.unnest import unnest_json_column, unnest_json_field
from adweave.quality.records import write_clean_and_quarantine
from adweave.reports import DATE, INTEGER, NUMBER
from adweave.storage import Location
from tests.rows import as_json, to_multiset, campaign_row, shopping_row

TEXTS = [
    *(
        '[{"a": "x"}]',
        ' \n[{"a": 1}, {"b": 2}]\t',
        '{"a": "x"}',
        ' {"a": null} ',
        '[{"A": "x"}]',
        "[]",
        "{}",
    ),
    *(
        "null",
        "7",
        '"text"',
        "true",
        '"[{\\"a\\": 1}]"',
        "[null]",
        '[1, {"a": "x"}, [{"a": "y"}], "z"]',
    ),
    *(
        '["{\\"a\\": \\"x\\"}"]',
        '[{"a": "x", "a": "y"}]',
        '[0, {"a": "x", "a": "\\u00e9\\"\\\\"}]',
        '["", {"a": ""}]',
    ),
    *(
        '{"a": 1.50}',
        '{"b": 1e1, "a": -0.0E0}',
        '{"a": 01.5}',
        '{"a": 1.}',
        '{"a": 1.5e}',
        '{"a": 1.5.5}',
        "{1.5: 1}",
    ),
    *(
        '{"a": ":1.5"}',
        '{"a":":1.5"}',
        '[":1.5", {"a" : 2.50}]',
        '{"a": "x\\":1.5"}',
        '{"a": "x":1.5"}',
    ),
    *(
        "",
        " ",
        '[{"a": "x"}',
        '[{"a": "x',
        '[{"a": "x"}] junk',
        '[{"a": "x"}][]',
        '[{"a": "x"}]]',
        '[{"a": "x"}],[]',
    ),
    *(
        '{"a": "x"},{"a": "y"}',
        "1,2",
        "[{'a': 'x'}]",
        '[{"a": NaN}]',
        '[{"a": 01}]',
        '[{"a": "x"},]',
        '[{"a": "\t"}]',
    ),
    *(
        '[{"a": "x\n}]',
        '[{"b": "\\q"}]',
        '[{"a": "x"}],null]',
        '[{"a": "x"}],null]}',
        '[{"a": "x"}],null],"b":[1',
    ),
]


def expected_values(text):
    """Return field `a` of each record using Python's JSON parser, or None if the JSON is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text, parse_constant=reject_constant, parse_int=str, parse_float=str
        )
    except ValueError:
        return None
    elements = (
        value if isinstance(value, list) else [value] if isinstance(value, dict) else []
    )
    return [
        element.get("a") if isinstance(element, dict) else None for element in elements
    ]


def assert_parsed_like_python(spark, pairs):
    parsed = parse_records({"left": ["a"], "right": ["a"]}).alias("parsed")
    df = spark.createDataFrame(pairs, "left string, right string").select(
        "left", "right", parsed
    )
    for left, right, *actual in df.select(
        "left", "right", "parsed.left.a", "parsed.right.a"
    ).collect():
        assert actual == [expected_values(left), expected_values(right)], (left, right)


def test_columns_are_parsed_strictly_and_independently(spark):
    assert_parsed_like_python(
        spark, [(left, right) for left in TEXTS for right in TEXTS]
    )


@st.composite
def damaged_texts(draw):
    scalars = st.none() | st.text('ab"\\{}[],: é', max_size=5)
    elements = (
        st.dictionaries(st.sampled_from("ab"), scalars)
        | scalars
        | st.lists(scalars, max_size=1)
    )
    text = json.dumps(draw(st.lists(elements, max_size=3) | elements))
    start = draw(st.integers(0, len(text)))
    return (
        text[:start]
        + draw(st.text('"}],\\ ', max_size=2))
        + text[start + draw(st.integers(0, 3)) :]
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(damaged_texts(), min_size=15, max_size=15))
def test_parsing_matches_python_on_fuzzed_json(spark, texts):
    assert_parsed_like_python(
        spark, [(left, right) for left in texts for right in texts]
    )


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            INTEGER,
            {"12": 12, "-3": -3, "4.0": 4, str(2**63 - 1): 2**63 - 1},
            ["1.5", "1,204", "n/a", "", str(2**63)],
        ),
        (
            NUMBER,
            {"1.5": 1.5, "-2e3": -2000.0, "7": 7.0},
            ["NaN", "Infinity", "1e999", "1d", "0x1p3", "--", "true"],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2024-02-30", "2024-2-3", "2024", "2024-02-03T00", "0000-01-01"],
        ),
    ],
)
def test_cast_json_value_returns_exact_value_or_null(spark, kind, good, bad):
    df = spark.createDataFrame([(text,) for text in [*good, *bad]], "text string")
    assert dict(df.select("text", cast_json_value(col("text"), kind)).collect()) == {
        **good,
        **dict.fromkeys(bad),
    }


def test_counts_parse_consistently_regardless_of_magnitude_or_quoting(warehouse_of):
    counts = {
        "9999999.0": 9_999_999,
        "10000000.0": 10**7,
        "1e3": 1000,
        "1e7": 10**7,
        "-1.50E+1": -15,
        "0.0e-9": 0,
    }
    counts |= {
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807.00": 2**63 - 1,
        "1200e-2": 12,
    }
    counts |= dict.fromkeys(["1.00000000000000001", f"1.{'0' * 60}1", "15e-1", "1e19"])
    counts |= dict.fromkeys(["1e999999999999", "1e-999999999"])
    literals = {
        literal: count
        for text, count in counts.items()
        for literal in (text, f'"{text}"')
    }
    # A scalar array element forces the row onto the slower of the two parsing paths.
    cases = [
        (literal, template % literal)
        for literal in literals
        for template in ('[{"impressions": %s}]', '[{"impressions":%s}, 1.5]')
    ]
    rows = [
        as_json(campaign_row(name=literal), metrics=metrics)
        for literal, metrics in cases
    ]
    validated_df = validate_records(
        warehouse_of(campaign_raw_json=rows).stack(CAMPAIGN_JSON), CAMPAIGN_JSON
    )
    actual = to_multiset(
        get_valid_records(validated_df).selectExpr(
            "campaign[0].name", "metrics[0].impressions"
        )
    )
    assert actual == {
        (literal, count): 2 for literal, count in literals.items() if count is not None
    }
    assert set(
        to_multiset(get_rejected_rows(validated_df).selectExpr("inline(faults)"))
    ) == {("metrics", "bad_value")}


@pytest.mark.parametrize("number", ["12345678.0", "1e3", "0.10"])
def test_ids_are_preserved_verbatim_regardless_of_quoting(warehouse_of, number):
    texts = [
        f'[{{"name": "a: 1.50 \\": 2.0", "id": {literal}}}]'
        for literal in (number, f'"{number}"')
    ]
    rows = [as_json(campaign_row(), campaign=text) for text in texts]
    raw_df = warehouse_of(campaign_raw_json=rows).stack(CAMPAIGN_JSON)
    expected = {(number, 'a: 1.50 ": 2.0'): 2}
    valid_df = get_valid_records(validate_records(raw_df, CAMPAIGN_JSON))
    assert (
        to_multiset(valid_df.selectExpr("campaign[0].id", "campaign[0].name"))
        == expected
    )
    assert (
        to_multiset(
            unnest_json_column(raw_df, "campaign", ["id", "name"]), "campaign.*"
        )
        == expected
    )


def test_infers_json_types_using_last_value_of_duplicate_keys(spark):
    text = '[{"n": "x", "q": "1", "t": "true", "b": false, "z": null, "l": [], "o": {"inner": 1}, "n": -1.5}, "{}", 3]'
    actual = spark.range(1).select(inline(infer_field_types(lit(text)))).collect()
    assert len(actual) == 7
    expected = {
        "n": "number",
        "q": "string",
        "t": "string",
        "b": "boolean",
        "z": "null",
        "l": "array",
        "o": "object",
    }
    assert dict(actual) == expected


def test_unnest_accepts_stringified_arrays_and_isolates_malformed_records(spark):
    children = [
        [{"k": "a"}, {"k": "a"}],
        '[{"k": "b"}]',
        {"k": "c"},
        '[{"k"',
        [],
        None,
        5,
    ]
    text = json.dumps(
        [{"id": parent_id, "child": child} for parent_id, child in enumerate(children)]
    )
    parents_df = unnest_json_column(
        spark.createDataFrame([(text,)], "parent string"), "parent", ["id", "child"]
    )
    unnested_df = unnest_json_field(parents_df, "parent", "child", ["k"])
    assert to_multiset(unnested_df, "parent.id", "child.k") == Counter(
        [("0", "a"), ("0", "a"), ("1", "b"), ("2", "c")]
    )
    assert (
        unnest_json_field(parents_df, "parent", "child", ["k"], outer=True).count() == 8
    )


def test_rejects_entire_row_with_all_validation_errors(warehouse_of):
    valid_row = as_json(
        campaign_row(), metrics='{"clicks": "12", "Impressions": "n/a"}'
    )
    invalid_row = as_json(
        campaign_row(), customer="[{", metrics='[{"clicks": 1}, {"clicks": "n/a"}]'
    )
    validated_df = validate_records(
        warehouse_of(campaign_raw_json=[valid_row, invalid_row]).stack(CAMPAIGN_JSON),
        CAMPAIGN_JSON,
    )
    assert [
        row.metrics[0].clicks for row in get_valid_records(validated_df).collect()
    ] == [12]
    (rejected,) = get_rejected_rows(validated_df).collect()
    assert rejected.faults == [("customer", "invalid_json"), ("metrics", "bad_value")]
    assert (rejected.customer, rejected.campaign) == (
        invalid_row["customer"],
        invalid_row["campaign"],
    )


@pytest.mark.parametrize("bad_copies", [0, 2])
def test_union_of_clean_and_quarantine_tables_equals_input(
    spark, warehouse_of, tmp_path, bad_copies
):
    rows = [as_json(shopping_row())] * 3 + [
        as_json(shopping_row(), segments='[{"date": "2024-02-30"}]')
    ] * bad_copies
    raw_df = warehouse_of(shopping_raw_json=rows).stack(SHOPPING_JSON)
    clean = Location(spark, tmp_path / "clean")
    quarantine = Location(spark, tmp_path / "quarantine")
    errors_df = write_clean_and_quarantine(raw_df, SHOPPING_JSON, clean, quarantine)
    assert to_multiset(errors_df, "column_name", "reason") == Counter(
        [("segments", "bad_value")] * bad_copies
    )
    assert spark.read.parquet(clean.path).count() == 3
    assert to_multiset(spark.read.parquet(clean.path)) + to_multiset(
        spark.read.parquet(quarantine.path).drop("faults")
    ) == to_multiset(raw_df)
