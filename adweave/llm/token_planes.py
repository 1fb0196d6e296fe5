"""Storage for a corpus as a single stream of token ids in compressed bit or byte planes.

The stream is split into blocks with a fixed number of ids. Each block is transposed into planes that hold the
same bit or byte position of every id, and each plane is one Zstandard frame. A store directory contains:

    chunks/      one row per block: its frames and the documents that overlap it
    index/       one row per block: its stream offset, size and doc_id range
    format.json  the layout; written last to serve as the completion marker

Both tables are Parquet, so Spark commits them on any file system and task retries leave no partial
output. Each task writes one shard covering a doc_id range, in which only the last block may be partial.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from adweave.errors import SettingsError, TableStateError
from adweave.llm.arrays import TextBatch, lengths_to_offsets, find_segment_ids
from adweave.llm.piece_cache import ID_TYPE
from adweave.llm.tasks import map_batches, iter_text_batches, text_bytes
from adweave.operators.broadcasts import broadcast_if_small
from adweave.storage import Location

ROW_GROUP_BYTES = 16 << 20
# Encoding allocates arrays dozens of times the text size, and reused Python workers retain their peak memory.
ENCODED_AT_ONCE = 256 << 10

# `position` and `doc_offsets` are token offsets relative to the start of the shard.
_CHUNK = "position long, n_ids int, n_bytes long, doc_ids array<long>, doc_offsets array<long>, planes array<binary>"
_FRAGMENT = "doc_id long, start long, n_tokens long, position long, ids binary"


class Encoder(Protocol):
    """A tokenizer that can be broadcast to the executors."""

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""


@dataclass(frozen=True)
class PlaneLayout:
    """Block format settings: token ids per block, bits per plane (1 or 8) and Zstandard compression level."""

    block_ids: int = 1 << 17
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise SettingsError(
                "A plane holds 1 or 8 bits of each id, and a block at least one id."
            )

    def pack(self, ids: np.ndarray) -> list[bytes]:
        """Compress a block into frames, least significant plane first. Planes above the maximum id are omitted."""
        compressor = zstandard.ZstdCompressor(level=self.level, write_checksum=True)
        planes = (
            (ids >> shift).astype(np.uint8)
            for shift in range(0, int(ids.max()).bit_length(), self.plane_bits)
        )
        return [
            compressor.compress(
                plane if self.plane_bits == 8 else np.packbits(plane & 1)
            )
            for plane in planes
        ]

    def unpack(self, frames: list[bytes], count: int) -> np.ndarray:
        """Decompress a block's frames into `count` token ids. Raises an error if a frame is corrupt."""
        ids = np.zeros(count, ID_TYPE)
        for plane_index, frame in enumerate(frames):
            plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
            values = (
                plane if self.plane_bits == 8 else np.unpackbits(plane, count=count)
            )
            ids |= values.astype(ID_TYPE) << (plane_index * self.plane_bits)
        return ids


def write_token_planes(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    eos_token_id: int,
    layout: PlaneLayout = PlaneLayout(),
) -> TokenStore:
    """Tokenize each text, append `eos_token_id`, and write the ids to a new directory in ascending `doc_id` order.

    Null and empty texts are stored as just the EOS token, and long texts span as many blocks as needed.
    Every row is stored: null doc_ids sort first, and rows with the same doc_id are ordered by text hash.
    Other columns are ignored, and empty input produces an empty store. The texts are shuffled once.
    """
    spark = docs.sparkSession
    store_dir = Location(spark, path)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        shard = _Shard(layout)
        for texts, (doc_ids,) in iter_text_batches(batches, ENCODED_AT_ONCE):
            ids, offsets = broadcast_encoder.value.encode(texts)
            shard.add(
                doc_ids, np.insert(ids, offsets[1:], eos_token_id), np.diff(offsets) + 1
            )
            yield from shard.take_chunks(at_least=layout.block_ids)
        yield from shard.take_chunks(at_least=1)
        pa.default_memory_pool().release_unused()

    sort_keys = [col("doc_id"), xxhash64("text")]
    rows = docs.select(text_bytes().alias("text"), col("doc_id").cast("long"))
    chunks = map_batches(
        rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        encode_shard,
        _CHUNK,
    )
    sharded = chunks.withColumn("shard", spark_partition_id())
    sharded.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        (store_dir / "chunks").path
    )
    _build_chunk_index(
        spark.read.parquet((store_dir / "chunks").literal_path)
    ).write.parquet((store_dir / "index").path)
    (store_dir / "format.json").write_text(json.dumps(asdict(layout)))
    return TokenStore(spark, path)


class TokenStore:
    """Token store reader. `index` has each block's `shard`, `position`, `start`, `n_ids`, `n_bytes` and doc_id range."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        store_dir = Location(spark, path)
        if not (store_dir / "format.json").exists():
            raise TableStateError(f"{path} is not a complete token store.")
        self.layout = PlaneLayout(**json.loads((store_dir / "format.json").read_text()))
        self.index = spark.read.parquet((store_dir / "index").literal_path)
        self._chunks = spark.read.parquet((store_dir / "chunks").literal_path)

    def documents(self, between: tuple[int, int] | None = None) -> DataFrame:
        """Return each document's `doc_id`, stream offset `start`, `n_tokens`, and `ids` as little-endian 32-bit integers.

        If `between` gives an inclusive (min, max) doc_id range, the index is used to skip blocks outside
        it. Only documents that cross a block boundary are shuffled, to reassemble their fragments.
        """
        shard_offsets = self.index.filter(col("position") == 0).select(
            "shard", col("start").alias("shard_start")
        )
        chunks = (self._chunks_for(*between) if between else self._chunks).join(
            broadcast_if_small(shard_offsets), "shard"
        )
        complete_docs = map_batches(
            chunks,
            partial(_iter_document_fragments, self.layout, whole=True),
            _FRAGMENT,
        ).drop("position")
        fragments = map_batches(
            chunks,
            partial(_iter_document_fragments, self.layout, whole=False),
            _FRAGMENT,
        )
        sorted_fragments = sort_array(collect_list(struct("position", "ids")))["ids"]
        ids = aggregate(
            sorted_fragments, lit(b""), lambda acc, fragment: concat(acc, fragment)
        )
        docs = complete_docs.unionByName(
            fragments.groupBy("doc_id", "start", "n_tokens").agg(ids.alias("ids"))
        )
        return docs.filter(col("doc_id").between(*between)) if between else docs

    def _chunks_for(self, min_doc_id: int, max_doc_id: int) -> DataFrame:
        matching_blocks = self.index.filter(
            (col("last_doc_id") >= min_doc_id) & (col("first_doc_id") <= max_doc_id)
        )
        block_key = struct("shard", "position")
        first, last = matching_blocks.agg(F.min(block_key), F.max(block_key)).first()
        if first is None:
            return self._chunks.limit(0)
        shard = col("shard")
        position = col("position")
        lower_bound_filter = (shard > first.shard) | (
            (shard == first.shard) & (position >= first.position)
        )
        upper_bound_filter = (shard < last.shard) | (
            (shard == last.shard) & (position <= last.position)
        )
        return self._chunks.filter(lower_bound_filter & upper_bound_filter)


class _Shard:
    """Buffers a task's token ids and their document metadata until they are packed into blocks."""

    def __init__(self, layout: PlaneLayout) -> None:
        self._layout = layout
        self._position = 0
        self._ids = np.empty(0, ID_TYPE)
        self._doc_ids: list[int | None] = []
        self._doc_offsets = np.zeros(1, np.int64)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._ids = np.concatenate([self._ids, ids])
        self._doc_ids += doc_ids.to_pylist()
        self._doc_offsets = np.concatenate(
            [
                self._doc_offsets[:-1],
                self._doc_offsets[-1] + lengths_to_offsets(lengths),
            ]
        )

    def take_chunks(self, at_least: int) -> Iterator[list]:
        while len(self._ids) >= at_least:
            block, self._ids = np.split(self._ids, [self._layout.block_ids])
            frames, stop = self._layout.pack(block), self._position + len(block)
            n_started = find_segment_ids(self._doc_offsets, stop - 1) + 1
            n_completed = find_segment_ids(self._doc_offsets, stop)
            doc_metadata = self._doc_ids[:n_started], self._doc_offsets[: n_started + 1]
            yield [
                [value]
                for value in (
                    self._position,
                    len(block),
                    sum(map(len, frames)),
                    *doc_metadata,
                    frames,
                )
            ]
            self._position, self._doc_ids, self._doc_offsets = (
                stop,
                self._doc_ids[n_completed:],
                self._doc_offsets[n_completed:],
            )


def _build_chunk_index(chunks: DataFrame) -> DataFrame:
    """Build the block index with global stream offsets. The unpartitioned window processes only one row per shard."""
    shard_sizes = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_offsets = shard_sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias(
            "shard_start"
        ),
    )
    return chunks.join(shard_offsets, "shard").select(
        "shard",
        "position",
        (col("shard_start") + col("position")).alias("start"),
        "n_ids",
        "n_bytes",
        array_min("doc_ids").alias("first_doc_id"),
        array_max("doc_ids").alias("last_doc_id"),
    )


def _iter_document_fragments(
    layout: PlaneLayout, batches: Iterator[pa.RecordBatch], *, whole: bool
) -> Iterator[list]:
    """Yield each block's complete documents if `whole`, otherwise its fragments of documents that span blocks."""
    for chunk in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    ):
        ids = layout.unpack(chunk["planes"], chunk["n_ids"])
        offsets = np.array(chunk["doc_offsets"])
        local_offsets = np.clip(offsets - chunk["position"], 0, len(ids))
        columns = [
            pa.array(chunk["doc_ids"], pa.int64()),
            pa.array(chunk["shard_start"] + offsets[:-1]),
            pa.array(np.diff(offsets)),
            pa.array(chunk["position"] + local_offsets[:-1]),
            TextBatch(ids.view(np.uint8), local_offsets * ID_TYPE.itemsize).to_arrow(),
        ]
        keep_mask = (np.diff(local_offsets) == np.diff(offsets)) == whole
        yield [column.filter(keep_mask) for column in columns]
