"""Cache token ids to avoid re-encoding repeated pieces of text."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from adweave.llm.arrays import TextBatch

ID_TYPE = np.dtype("<u4")
CAPACITY = 600_000
MAX_CACHED_PIECE_LENGTH = 48


class PieceCache:
    """A cache of token ids for up to `capacity` short pieces. Caching never affects results.

    On overflow, the newest quarter of the entries is evicted. Frequent pieces tend to appear early, so they stay cached.
    """

    def __init__(self, capacity: int = CAPACITY) -> None:
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(
        self,
        pieces: pa.Array,
        encode_uncached: Callable[[list[bytes]], Iterable[bytes]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `pieces`, in order, and each piece's offset into them.

        `encode_uncached` receives the distinct cache misses and returns the ids of each as `ID_TYPE` bytes.
        """
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        token_ids = list(map(self._known.get, distinct_pieces))
        miss_indices = [i for i, ids in enumerate(token_ids) if ids is None]
        for i, ids in zip(
            miss_indices,
            encode_uncached([distinct_pieces[i] for i in miss_indices]),
            strict=True,
        ):
            token_ids[i] = ids
            self._remember(distinct_pieces[i], ids)
        encoded = TextBatch.from_arrow(
            pa.array(token_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return encoded.data.view(ID_TYPE), encoded.offsets // ID_TYPE.itemsize

    def _remember(self, piece: bytes, ids: bytes) -> None:
        if len(piece) > MAX_CACHED_PIECE_LENGTH:
            return
        self._known[piece] = ids
        if len(self._known) > self._capacity:
            for _ in range(self._capacity // 4 + 1):
                self._known.popitem()
