"""Shared tokenizer utilities for loading vocabularies and encoding each distinct word once."""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadbay.errors import SetupError
from loadbay.llm.batches import (
    MAX_SLICE_BYTES,
    byte_sizes,
    split_bytes,
    flatten_bytes,
    slice_by_size,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Lookup tables by byte value. The last marks bytes that can start a UTF-8 whitespace character.
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_MARK = np.isin(np.arange(256), list(b'!"#$%&()*+,-.:;=?@'))
_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_MAY_START_WHITESPACE = _IS_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def read_vocabulary(path: str | None, default_name: str) -> str:
    """Read the local file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise SetupError(
            f"name a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
        )
    return Path(
        path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    ).read_text("utf-8")


class WordwiseEncoding:
    """Token ids for a batch of texts, stored once per distinct word.

    A word starts at the last character of a whitespace run, or at a punctuation mark that follows
    a letter. The tokenizer must split at these boundaries and must not use context across them.
    ``encode`` maps an array of words to an array of token id lists.
    """

    def __init__(self, texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]):
        self._portions = list(slice_by_size(byte_sizes(texts), MAX_SLICE_BYTES))
        words, self._first_words = zip(
            *(_split_words(texts[chunk]) for chunk in self._portions)
        )
        self._word_counts = [len(chunk_words) for chunk_words in words]
        dict_encoded = pc.dictionary_encode(pa.chunked_array(words)).combine_chunks()
        self._codes = dict_encoded.indices
        self._ids = encode(dict_encoded.dictionary)

    def __iter__(self):
        """Yield each slice of the batch with the token id lists of its texts."""
        offset = 0
        for chunk, count, bounds in zip(
            self._portions, self._word_counts, self._first_words
        ):
            yield chunk, concat_lists(
                self._ids.take(self._codes[offset : offset + count]), bounds
            )
            offset += count


def concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive bounds."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)


def _split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat array of all words and the text boundaries as word offsets."""
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _IS_SPACE[data[:-1]] & ~_MAY_START_WHITESPACE[data[1:]]
    # Trailing whitespace in one text must not start a word in the next.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_MARK[data[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return split_bytes(data, word_offsets), np.searchsorted(word_offsets, text_offsets)
