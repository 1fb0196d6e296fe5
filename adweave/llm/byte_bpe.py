"""Byte-level byte-pair encoding (BPE) and decoding using a file of merge ranks."""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from adweave.errors import SettingsError
from adweave.llm.arrays import TextBatch, iter_blocks, to_list_array, lengths_to_offsets
from adweave.llm.columns import columns_except
from adweave.llm.piece_cache import PieceCache
from adweave.llm.pretokenizer import Pretokenizer
from adweave.llm.tasks import map_batches, map_texts

IDS_PER_BATCH = 1 << 20
REPLACEMENT_BYTES = "\ufffd".encode()


class BytePairCodec:
    """A BPE encoder and decoder in which each token's ID is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise SettingsError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._ranks = dict(ranks)
        self._tokens = TextBatch.from_arrow(
            pa.array(
                [
                    id_to_token.get(rank, REPLACEMENT_BYTES)
                    for rank in range(max(id_to_token) + 2)
                ]
            )
        )
        self._pretokenizer = Pretokenizer()
        self._cache = PieceCache()

    @classmethod
    def from_file(cls, path: Path | str) -> BytePairCodec:
        """Load a vocabulary in `.tiktoken` format: one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch, returning the concatenated token IDs and each text's offset into them."""
        pieces = self._pretokenizer.split(texts)
        token_ids, offsets = self._cache.encode(
            pieces.to_arrow(), lambda cache_misses: map(self._merge, cache_misses)
        )
        return token_ids, offsets[np.searchsorted(pieces.offsets, texts.offsets)]

    def byte_offsets(self, token_ids: np.ndarray) -> np.ndarray:
        """Return each token's start offset in the decoded bytes, followed by the final end offset."""
        return lengths_to_offsets(self._tokens.lengths[token_ids])

    def decode(self, token_ids: np.ndarray, offsets: np.ndarray) -> TextBatch:
        """Decode token IDs into a text batch. Out-of-vocabulary IDs decode to U+FFFD."""
        unknown_id = len(self._tokens) - 1
        tokens = TextBatch.from_arrow(
            self._tokens.to_arrow().take(
                np.where(
                    (token_ids < 0) | (token_ids > unknown_id), unknown_id, token_ids
                )
            )
        )
        return TextBatch(tokens.data, tokens.offsets[offsets])

    def _merge(self, piece: bytes) -> bytes:
        """Merge adjacent pairs by lowest rank, leftmost first, until no merges remain. A heap keeps long pieces fast."""
        get_rank, size = self._ranks.get, len(piece)
        if piece in self._ranks:
            return struct.pack("<I", get_rank(piece))
        stops = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, stop = heappop(merge_heap)
            right_start = stops[start]
            if not right_start or stops[right_start] != stop:
                continue
            stops[start], stops[right_start], prev_starts[stop] = stop, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : stop])) is not None
            ):
                heappush(merge_heap, (rank, prev_starts[start], stop))
            if (
                stop < size
                and (rank := get_rank(piece[start : stops[stop]])) is not None
            ):
                heappush(merge_heap, (rank, start, stops[stop]))
        token_ids = [
            get_rank(piece[start:stop])
            for start, stop in enumerate(stops[:size])
            if stop
        ]
        return struct.pack(f"<{len(token_ids)}I", *token_ids)


def encode_texts(
    docs_df: DataFrame,
    codec: BytePairCodec,
    passthrough_columns: Sequence[str] = ("doc_id",),
    *,
    decode: bool = False,
) -> DataFrame:
    """Tokenise each text, returning `passthrough_columns`, `token_ids` and their starting byte offsets as `token_offsets`.

    If `decode` is true, the same pass also decodes the IDs into a binary `decoded` column.

    There are no special tokens. Null or empty text produces no IDs, and long texts or words are never
    truncated. Rows are encoded independently, regardless of ID, and empty input produces no rows.
    Output columns overwrite passthrough columns with the same name.
    """
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: TextBatch) -> list[pa.Array]:
        token_ids, offsets = broadcast_codec.value.encode(texts)
        token_offsets = broadcast_codec.value.byte_offsets(token_ids)[:-1] - np.repeat(
            texts.offsets[:-1], np.diff(offsets)
        )
        columns = [
            to_list_array(offsets, token_ids.astype(np.int32)),
            to_list_array(offsets, token_offsets.astype(np.int32)),
        ]
        return (
            [*columns, broadcast_codec.value.decode(token_ids, offsets).to_arrow()]
            if decode
            else columns
        )

    schema = "token_ids array<int>, token_offsets array<int>"
    return map_texts(
        docs_df,
        encode_batch,
        f"{schema}, decoded binary" if decode else schema,
        passthrough_columns,
    )


def decode_ids(
    encoded_df: DataFrame,
    codec: BytePairCodec,
    passthrough_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's `token_ids`, returning `passthrough_columns` and a binary `decoded` column.

    A null list decodes to empty bytes, and a null or unknown ID to U+FFFD.
    """
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)
    retained_columns = columns_except(passthrough_columns, ["decoded"])

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(0)).fill_null(0).to_numpy()
            for row_slice in iter_blocks(lengths_to_offsets(lengths), IDS_PER_BATCH):
                token_ids, *passthrough_arrays = batch[row_slice].columns
                texts = broadcast_codec.value.decode(
                    token_ids.flatten().fill_null(-1).to_numpy(),
                    lengths_to_offsets(lengths[row_slice]),
                )
                yield [*passthrough_arrays, texts.to_arrow()]

    input_columns = [
        column.alias(f"_{index}")
        for index, column in enumerate([col("token_ids"), *retained_columns])
    ]
    schema = StructType([*encoded_df.select(retained_columns).schema]).add(
        "decoded", "binary"
    )
    return map_batches(encoded_df.select(input_columns), decode_batches, schema)
