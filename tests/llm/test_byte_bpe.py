import base64
import sys
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from adweave.errors import SettingsError
from adweave.llm import queries
from adweave.llm.arrays import TextBatch
from adweave.llm.byte_bpe import BytePairCodec, decode_ids, encode_texts
from adweave.llm.pretokenizer import Pretokenizer
from adweave.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, with_conflicting_columns

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split,
        resolve_tokenizer_path(queries.BYTE_RANKS_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(resolve_tokenizer_path(queries.BYTE_RANKS_FILE))


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(letters)
        for size in range(6)
        for letters in product(" \n'srel1!", repeat=size)
    ]
    pieces = Pretokenizer().split(TextBatch.from_arrow(pa.array(texts)))
    assert list(pieces) == [
        piece.encode() for text in texts for piece in regex.findall(PATTERN, text)
    ]


def test_character_classes_match_tiktoken_for_all_code_points():
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    byte_ranks = {bytes([value]): value for value in range(256)}
    pretokenizer = Pretokenizer()
    for prefix, pattern in (("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        pieces = pretokenizer.split(
            TextBatch.from_arrow(
                pa.array([prefix + character for character in characters])
            )
        )
        same_class_chars = [
            piece[1]
            for piece in pieces.to_arrow().cast(pa.string()).to_pylist()
            if len(piece) == 2
        ]
        assert (
            "".join(same_class_chars)
            == bytes(matcher.encode_ordinary("".join(characters))).decode()
        )


@given(
    texts=st.lists(
        st.text(st.sampled_from("  \n'aaellrs0=") | st.characters(codec="utf-8")),
        min_size=1,
    )
)
def test_token_ids_match_tiktoken_and_round_trip(codec, library, texts):
    ids, offsets = codec.encode(TextBatch.from_arrow(pa.array(texts)))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(library.encode_ordinary, texts)
    )
    assert list(codec.decode(ids, offsets)) == [text.encode() for text in texts]


def test_edge_case_rows_round_trip_with_correct_ids_and_offsets(
    odd_docs, codec, library
):
    docs = with_conflicting_columns(odd_docs, "token_ids", "Decoded")
    encoded_df = encode_texts(docs, codec, docs.columns)
    rows = decode_ids(encoded_df, codec, encoded_df.columns).collect()
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        EDGE_CASE_ROWS
    )
    for row in rows:
        lengths = map(len, library.decode_tokens_bytes(row.token_ids))
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.token_offsets == list(accumulate(lengths, initial=0))[:-1]
        assert (row.decoded, row["a.b`c"]) == ((row.text or "").encode(), "theirs")


def test_decode_handles_unknown_ids_null_arrays_and_empty_input(spark, no_docs, codec):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -1, 99_999])], "doc_id long, token_ids array<int>"
    )
    decoded = {
        row.doc_id: row.decoded.decode()
        for row in decode_ids(encoded_df, codec).collect()
    }
    assert decoded == {1: "", 2: "a\ufffd\ufffd\ufffd"}
    assert decode_ids(encode_texts(no_docs, codec), codec).collect() == []


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(SettingsError):
        BytePairCodec({b"a": 0})


def test_round_trip_report_matches_tiktoken_on_sample(
    spark, sample_dir, sample_rows, library
):
    def compute_expected_fields(text):
        ids = library.encode_ordinary(text)
        return (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert to_multiset(queries.byte_pair_round_trip(spark, sample_dir)) == to_multiset(
        (i, *compute_expected_fields(text)) for i, text in sample_rows
    )
