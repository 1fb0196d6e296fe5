import string
import tracemalloc
import zlib
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adweave.errors import SettingsError, TableStateError
from adweave.llm import queries, token_planes
from adweave.llm.arrays import TextBatch
from adweave.llm.piece_cache import PieceCache
from adweave.llm.token_planes import PlaneLayout, TokenStore, write_token_planes
from adweave.llm.tokenizer_files import FileTokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

CHARACTERS = st.sampled_from(" \n\t'séΣ1.\u0301\x1c\x85\xa0") | st.characters(
    codec="utf-8"
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)))


@pytest.fixture(scope="module")
def tokenizer():
    return FileTokenizer(
        resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE), by_word=True
    )


def encode_token_bytes(reference_tokenizer, text):
    return np.array(
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
        "<u4",
    ).tobytes()


@given(
    ids=st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 3), min_size=1),
    plane_bits=st.sampled_from([1, 8]),
)
def test_planes_round_trip(ids, plane_bits):
    layout = PlaneLayout(plane_bits=plane_bits)
    assert layout.unpack(layout.pack(np.array(ids, "<u4")), len(ids)).tolist() == ids


def test_pack_transposes_bytes_and_unpack_detects_corruption():
    frames = PlaneLayout().pack(np.array([0x0102, 0x0304, 0x0006], "<u4"))
    assert [zstandard.decompress(frame) for frame in frames] == [b"\2\4\6", b"\1\3\0"]
    # Corrupt the frame on purpose.
    with pytest.raises(zstandard.ZstdError):
        PlaneLayout().unpack([frames[0].replace(b"\2\4\6", b"\2\4\7")], 3)


@given(texts=st.lists(st.text(CHARACTERS), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(library, tokenizer, texts):
    ids, offsets = tokenizer.encode(TextBatch.from_arrow(pa.array(texts)))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_punctuation_after_letter_matches_reference_tokenizer(library, tokenizer):
    suffixes = [
        "",
        "s",
        "ll",
        "1",
        "!",
        "'s",
        "\u0338",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    text = " ".join(
        f"{word}{punct}{suffix}"
        for word in ("It", "we'r")
        for punct in string.punctuation
        for suffix in suffixes
    )
    assert (
        tokenizer.encode(TextBatch.from_arrow(pa.array([text])))[0].tolist()
        == library.encode(text).ids
    )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(SettingsError):
        FileTokenizer(path, by_word=True)
    ids, _ = FileTokenizer(path).encode(
        TextBatch.from_arrow(pa.array(["two  words\n", ""]))
    )
    assert ids.tolist() == Tokenizer.from_file(str(path)).encode("two  words\n").ids


def test_cache_overflow_does_not_change_output():
    cache = PieceCache(capacity=4)
    pieces = [str(i % 11).zfill(4).encode() for i in range(40)]
    for _ in range(3):
        assert cache.encode(pa.array(pieces), lambda misses: misses)[
            0
        ].tobytes() == b"".join(pieces)


@pytest.mark.parametrize(
    "layout", [PlaneLayout(block_ids=1000), PlaneLayout(block_ids=777, plane_bits=1)]
)
def test_edge_case_rows_round_trip_in_order(
    odd_docs, library, tokenizer, tmp_path, layout
):
    store = write_token_planes(
        with_conflicting_columns(odd_docs, "ids"),
        str(tmp_path / "ids"),
        tokenizer,
        1,
        layout,
    )
    rows = store.documents().orderBy("start").collect()
    assert to_multiset((row.doc_id, bytes(row.ids)) for row in rows) == to_multiset(
        (i, encode_token_bytes(library, text)) for i, text in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(i for i, _ in EDGE_CASE_ROWS if i is not None),
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    blocks = store.index.orderBy("start").collect()
    assert [block.start for block in blocks] == list(
        accumulate((block.n_ids for block in blocks[:-1]), initial=0)
    )
    assert sum(block.n_ids != layout.block_ids for block in blocks) <= len(
        {block.shard for block in blocks}
    )


def test_index_finds_document_range_across_shards(
    spark, library, tokenizer, tmp_path, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(60)]
    store = write_token_planes(
        documents(spark, rows),
        str(tmp_path / "ids"),
        tokenizer,
        1,
        PlaneLayout(block_ids=64),
    )
    assert store.index.select("shard").distinct().count() > 2
    starts = list(
        accumulate(
            (len(encode_token_bytes(library, text)) // 4 for _, text in rows), initial=0
        )
    )
    actual = [
        (row.doc_id, row.start, bytes(row.ids))
        for row in store.documents(between=(17, 41)).collect()
    ]
    assert sorted(actual) == [
        (i, starts[i], encode_token_bytes(library, text)) for i, text in rows[17:42]
    ]
    assert store.documents(between=(70, 80)).isEmpty()


def test_accepts_empty_corpus_and_rejects_incomplete_store(
    spark, no_docs, tokenizer, tmp_path
):
    assert (
        write_token_planes(no_docs, str(tmp_path / "ids"), tokenizer, 1)
        .documents()
        .collect()
        == []
    )
    with pytest.raises(TableStateError):
        TokenStore(spark, str(tmp_path))


def test_stored_token_ids_query_matches_reference_tokenizer(
    spark, sample_dir, sample_rows, library
):
    token_bytes = {
        doc_id: encode_token_bytes(library, text)
        for doc_id, text in sorted(sample_rows)
    }
    starts = accumulate(
        (len(packed) // 4 for packed in token_bytes.values()), initial=0
    )
    expected = [
        (i, start, len(packed) // 4, zlib.crc32(packed))
        for (i, packed), start in zip(token_bytes.items(), starts)
    ]
    assert to_multiset(queries.stored_token_ids(spark, sample_dir)) == to_multiset(
        expected
    )


def test_task_encodes_large_shard_with_bounded_memory(
    spark, tokenizer, tmp_path, monkeypatch
):
    map_batches_spy = Mock(wraps=token_planes.map_batches)
    monkeypatch.setattr(token_planes, "map_batches", map_batches_spy)
    write_token_planes(
        documents(spark, [(0, "word")]), str(tmp_path / "store"), tokenizer, 1
    )
    write_shard = map_batches_spy.call_args.args[1]
    shard = pa.record_batch(
        {"text": [generate_text(0, 2000).encode()] * 400, "doc_id": range(400)}
    )
    list(write_shard([shard[:1]]))

    tracemalloc.start()
    try:
        assert len(list(write_shard([shard]))) > 1
        assert tracemalloc.get_traced_memory()[1] < 8 << 20
    finally:
        tracemalloc.stop()
