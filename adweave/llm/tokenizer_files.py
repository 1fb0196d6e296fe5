"""Text encoding with a Hugging Face `tokenizers` JSON file."""

import json
import os
import string
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from adweave.errors import SettingsError
from adweave.llm.arrays import NOT_SPACE, TextBatch, WordBatch, lengths_to_offsets
from adweave.llm.piece_cache import ID_TYPE, PieceCache

WORDS_PER_CALL = 32

_ASCII_LETTER = np.array([chr(value) in string.ascii_letters for value in range(256)])
_WHITESPACE_PROBE_TEXT = (
    "It's  a\ttest,\nof 12 34 words .\r\n\n- and\x0bsigns\x0c! é \u0301 "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return a vocabulary file's path on the submitting machine. `directory` defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingsError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(directory, name)


class FileTokenizer:
    """Produces the same token ids as `tokenizers` does for whole texts, without adding special tokens.

    Set `by_word` if the tokenizer discards whitespace and uses no context across whitespace or
    letter-to-punctuation boundaries. Each distinct word is then encoded only once, which is several times
    faster. The instance stores the file's contents, so the file need not be shipped to executors.
    """

    def __init__(self, file: Path | str, *, by_word: bool = False) -> None:
        definition = json.loads(Path(file).read_bytes()) | {
            "truncation": None,
            "padding": None,
        }
        delimiters = set(string.punctuation).difference(
            *(token["content"] for token in definition["added_tokens"])
        )
        self._definition = json.dumps(definition)
        self._ends_word = np.array([chr(value) in delimiters for value in range(256)])
        self._by_word = by_word
        self._cache = PieceCache()
        if by_word and not self._is_separable():
            raise SettingsError(
                f"{file} looks beyond single words, so it cannot be applied word by word."
            )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_word:
            return self._cache.encode(
                texts.to_arrow(),
                lambda misses: (self._ids(text).tobytes() for text in misses),
            )
        words = self._words(texts)
        ids, offsets = self._cache.encode(words.values, self._encode_words)
        return ids, offsets[words.offsets]

    @cached_property
    def _library(self) -> Tokenizer:
        """The underlying tokenizer. With `by_word`, a space is added as a separator token so words can be batched."""
        tokenizer = Tokenizer.from_str(self._definition)
        if self._by_word:
            tokenizer.add_tokens([AddedToken(" ", normalized=False)])
        return tokenizer

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(
            self._library.encode_batch_fast([text.decode()], add_special_tokens=False)[
                0
            ].ids,
            ID_TYPE,
        )

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        space_id = self._library.token_to_id(" ")
        encoded = [
            self._ids(b" ".join(batch) + b" ")
            for batch in batched(words, WORDS_PER_CALL)
        ]
        ids = np.concatenate([np.empty(0, ID_TYPE), *encoded])
        token_counts = np.diff(np.flatnonzero(ids == space_id), prepend=-1) - 1
        packed = ids[ids != space_id].tobytes()
        offsets = lengths_to_offsets(token_counts * ID_TYPE.itemsize)
        return (packed[start:stop] for start, stop in pairwise(offsets.tolist()))

    def _words(self, texts: TextBatch) -> WordBatch:
        delimiter_positions = np.flatnonzero(self._ends_word[texts.data])
        return texts.split(
            NOT_SPACE,
            breaks=delimiter_positions[
                _ASCII_LETTER[texts.data[delimiter_positions - 1]]
            ],
        )

    def _is_separable(self) -> bool:
        tokenizer = Tokenizer.from_str(self._definition)
        probe = _WHITESPACE_PROBE_TEXT + "it".join(string.punctuation)
        words = (
            self._words(TextBatch.from_arrow(pa.array([probe])))
            .values.cast(pa.string())
            .to_pylist()
        )
        word_encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return (
            word_encoding.ids == tokenizer.encode(probe, add_special_tokens=False).ids
        )
