"""Strict parsing of JSON strings that contain a list of records.

An array yields its elements, a single object yields one element, and null or any other scalar yields
no elements.

`from_json` alone is too permissive for validation. It ignores trailing content after the first
value, and it returns null for both malformed JSON and schema mismatches. Each string is therefore
wrapped in a frame, `{"slot": [<text>, <sentinel>]}`, before parsing. The sentinel is parsed as the
second element only if the string is exactly one JSON value.
"""

from __future__ import annotations

import json
import operator
import secrets
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    from_json,
    get,
    isnull,
    length,
    lit,
    map_entries,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    reverse,
    rlike,
    rtrim,
    size,
    startswith,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from adweave.functions.datetimes import calendar_day
from adweave.functions.numbers import finite

# Randomised so that input data cannot spoof any part of the frame.
_FRAME_NONCE = secrets.token_hex(6)
_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# The string "12" and the number 12 are identical when parsed as StringType. Prefixing every string
# with a marker distinguishes them.
_STRING_MARKER = "s"
_STRING_BODY_PATTERN = r'((?:[^"\\]++|\\.)*+)'
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

_DECIMAL_NUMBER_PATTERN = r"\A\s*+[+-]?+[\d.]++(?:[eE][+-]?+\d++)?+\s*+\z"
_NUMBER_PARTS_PATTERN = r"\A\s*+[+-]?+(\d*+)\.?+(\d*+)[eE]?+([+-]?+\d*+)"

# Spark parses an unquoted number with a fraction or exponent as a double, even for a string field,
# so quote these values first. The character before a quote indicates whether it closes a field name.
_FLOAT_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?+\d++)?+|[eE][+-]?+\d++)"
_FLOAT_MEMBER_PATTERN = rf'"(?<![\\\s\[{{,:]")(\s*+:\s*+)({_FLOAT_PATTERN})'


def parse_records(fields_by_column: Mapping[str, Sequence[str]]) -> Column:
    """Parse JSON string columns into a struct with one array of records per column.

    `fields_by_column` maps each column name to the fields to extract. All fields are read as strings,
    and numbers keep their original formatting, quoted or not. Missing fields and all fields of
    non-object elements are null. An array is null only if its JSON is invalid.

    Well-formed rows need a single parser call for all columns. Only rows with malformed JSON or a
    schema mismatch fall back to per-column parsing.
    """
    slots = [
        _FrameSlot(
            column,
            col(column),
            StructType([StructField(name, StringType()) for name in field_names]),
        )
        for column, field_names in fields_by_column.items()
    ]

    def parse_per_column(objects: Column) -> Column:
        def parse_slot(index: int, slot: _FrameSlot) -> Column:
            return transform(
                get(objects, index),
                lambda marked_json: from_json(
                    _strip_string_markers(marked_json), slot.element
                ),
            )

        return struct(
            *(
                parse_slot(index, slot).alias(slot.name)
                for index, slot in enumerate(slots)
            )
        )

    def extract_with_fallback(frame: Column) -> Column:
        fast_path = struct(*(slot.elements(frame).alias(slot.name) for slot in slots))
        objects = transform(array(*fields_by_column), _parse_marked_objects)
        return when(_is_valid_frame(frame, slots), fast_path).otherwise(
            _let(objects, parse_per_column)
        )

    return _let(_parse_frame(slots), extract_with_fallback)


def infer_field_types(text: Column) -> Column:
    """Return the `field_name` and `json_type` of each top-level field of every object in `text`.

    Types follow the JSON syntax, so a quoted number is a string. If an object has duplicate keys,
    the last occurrence is used. Returns null for invalid JSON.
    """
    type_lookup = map_from_arrays(
        lit(list(_TYPE_BY_FIRST_CHARACTER)),
        lit(list(_TYPE_BY_FIRST_CHARACTER.values())),
    )

    def describe_field(entry: Column) -> Column:
        inferred_type = coalesce(
            try_element_at(type_lookup, substring(entry["value"], 1, 1)), lit("number")
        )
        json_type = when(entry["value"].isNull(), "null").otherwise(inferred_type)
        return struct(
            substr(entry["key"], lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )

    def deduplicate_entries(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: array_position(entries["key"], entry["key"])
            == index + 1,
        )

    def describe_object(marked_json: Column) -> Column:
        reversed_entries = reverse(
            map_entries(from_json(marked_json, "map<string, string>"))
        )
        return transform(_let(reversed_entries, deduplicate_entries), describe_field)

    return flatten(
        transform(array_compact(_parse_marked_objects(text)), describe_object)
    )


def cast_json_value(text: Column, data_type: DataType) -> Column:
    """Cast a JSON scalar to a long, finite double, yyyy-MM-dd date or string, returning null on failure."""
    match data_type:
        case LongType():
            return coalesce(
                text.try_cast(data_type),
                when(
                    _is_whole_number(text),
                    text.try_cast("decimal(38)").try_cast(data_type),
                ),
            )
        case DoubleType():
            return when(
                text.rlike(_DECIMAL_NUMBER_PATTERN), finite(text.try_cast(data_type))
            )
        case DateType():
            return calendar_day(text)
        case _:
            return text.try_cast(data_type)


def _is_whole_number(text: Column) -> Column:
    """Check whether `text` is a decimal number with a zero fractional part after applying its exponent."""
    integer_part, fractional_part, exponent = (
        regexp_extract(text, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    num_digits = length(rtrim(concat(integer_part, fractional_part), lit("0")))
    shift = coalesce(exponent.try_cast("int"), lit(0))
    return text.rlike(_DECIMAL_NUMBER_PATTERN) & (
        (num_digits == 0) | (num_digits - length(integer_part) <= shift)
    )


class _FrameSlot:
    """A frame field wrapping one JSON string. Elements are parsed as `element_type`: a string or struct of strings."""

    def __init__(
        self, name: str, text: Column, element_type: StringType | StructType
    ) -> None:
        self.name = name
        self.text = text
        self.element = element_type
        self.field = StructField(
            f"{name}_{_FRAME_NONCE}", ArrayType(ArrayType(element_type))
        )
        self._sealed_field = (
            element_type.names[0] if isinstance(element_type, StructType) else None
        )
        self._is_array = self._opens_with("[")

    def member(self) -> Column:
        """Serialise this slot as a JSON member of the frame, wrapping non-array input in an array."""
        sentinel = json.dumps(
            [{self._sealed_field: _FRAME_NONCE} if self._sealed_field else _FRAME_NONCE]
        )
        array_json = when(self._is_array, self.text).otherwise(
            concat(lit("["), self.text, lit("]"))
        )
        return concat(
            lit(f'"{self.field.name}":['),
            coalesce(array_json, lit("[]")),
            lit(f",{sentinel}]"),
        )

    def holds_one_value(self, frame: Column) -> Column:
        """Use the parsed frame to check whether the input is null or exactly one JSON value."""
        content = frame[self.field.name]
        sentinel = get(get(content, 1), 0)
        has_sentinel = (
            sentinel[self._sealed_field] if self._sealed_field else sentinel
        ) == _FRAME_NONCE
        return has_sentinel & (
            self._is_array | isnull(self.text) | (size(get(content, 0)) == 1)
        )

    def elements(self, frame: Column) -> Column:
        """Extract this slot's elements from the parsed frame."""
        return when(
            self._is_array | self._opens_with("{"), get(frame[self.field.name], 0)
        ).otherwise(array())

    def _opens_with(self, bracket: str) -> Column:
        return startswith(self.text, lit(bracket)) | rlike(
            self.text, lit(rf"\A\s+\{bracket}")
        )


def _parse_frame(slots: Sequence[_FrameSlot]) -> Column:
    frame = concat(
        lit("{"), concat_ws(",", *(slot.member() for slot in slots)), lit("}")
    )
    with_quoted_floats = regexp_replace(frame, _FLOAT_MEMBER_PATTERN, '"$1"$2"')
    return from_json(
        with_quoted_floats,
        StructType([slot.field for slot in slots]).add(
            _CORRUPT_RECORD_COLUMN, StringType()
        ),
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_frame(frame: Column, slots: Sequence[_FrameSlot]) -> Column:
    return reduce(
        operator.and_,
        (slot.holds_one_value(frame) for slot in slots),
        isnull(frame[_CORRUPT_RECORD_COLUMN]),
    )


def _parse_marked_objects(text: Column) -> Column:
    """Return each element as JSON with string markers (null for non-objects), or null if `text` is invalid."""

    def extract_objects(marked_json: Column) -> Column:
        slot = _FrameSlot("value", marked_json, StringType())
        elements = _let(
            _parse_frame([slot]),
            lambda frame: when(_is_valid_frame(frame, [slot]), slot.elements(frame)),
        )
        return transform(
            elements, lambda element: when(element.startswith("{"), element)
        )

    return _let(
        regexp_replace(text, f'"{_STRING_BODY_PATTERN}"', f'"{_STRING_MARKER}$1"'),
        extract_objects,
    )


def _strip_string_markers(marked_json: Column) -> Column:
    return regexp_replace(
        marked_json, f'"{_STRING_MARKER}{_STRING_BODY_PATTERN}"', '"$1"'
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it repeatedly."""
    return get(transform(array(value), body), 0)
