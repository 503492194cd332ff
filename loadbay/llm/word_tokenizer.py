"""Get the ids of many short texts from a ``tokenizers`` definition, cheaply."""

import itertools
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from loadbay.llm.batches import byte_sizes, slice_by_size

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = r"\A[ \n]?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+\z"
_BYTES_PER_CALL = 2**14
_ID_LISTS = pa.list_(pa.uint32())


class WordTokenizer:
    """Gives the library's ids for whole texts, without special tokens, truncation or padding.

    The library spends most of its time normalising and splitting. If a trial shows that it merely
    respells a word of Latin letters, letter by letter, and its model marks the ends of words, then
    such words are respelt here and go straight to the model, many in one call.
    """

    def __init__(self, definition: str):
        # A task has one core, and the library would start a thread for each of the host's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._whole = Tokenizer.from_str(definition)
        self._whole.no_truncation()
        self._whole.no_padding()
        self._model_only = Tokenizer(self._whole.model)
        self._model_only.pre_tokenizer = WhitespaceSplit()

        self._spelling = {
            ord(letter): "".join(self._prepared(letter)) for letter in _LETTERS
        }
        trial = self._prepared(f"{_LETTERS} {_LETTERS}\n{_LETTERS}")
        mark = getattr(self._whole.model, "end_of_word_suffix", None)
        self._word_ends = None
        if mark and trial == [_LETTERS.translate(self._spelling)] * 3:
            ids = self._whole.get_vocab()
            self._word_ends = np.array(
                [ids[token] for token in ids if token.endswith(mark)]
            )

    def __call__(self, texts: pa.BinaryArray) -> pa.ListArray:
        if self._word_ends is None:
            return self._by_library(texts)
        is_plain = pc.match_substring_regex(texts, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain = np.flatnonzero(is_plain)
        others = np.flatnonzero(~is_plain)
        lists = [
            self._by_model(texts.take(plain)),
            self._by_library(texts.take(others)),
        ]
        return pa.concat_arrays(lists).take(
            np.argsort(np.r_[plain, others], kind="stable")
        )

    def _prepared(self, text: str) -> list[str]:
        normalizer = self._whole.normalizer
        splitter = self._whole.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [word for word, _ in splitter.pre_tokenize_str(text)]
            if splitter
            else [text]
        )

    def _by_library(self, texts: pa.BinaryArray) -> pa.ListArray:
        lists = [pa.array([], _ID_LISTS)]
        for portion in slice_by_size(byte_sizes(texts), _BYTES_PER_CALL):
            strings = [
                text.decode(errors="replace") for text in texts[portion].to_pylist()
            ]
            encodings = self._whole.encode_batch_fast(strings, add_special_tokens=False)
            lists.append(pa.array([encoding.ids for encoding in encodings], _ID_LISTS))
        return pa.concat_arrays(lists)

    def _by_model(self, words: pa.BinaryArray) -> pa.ListArray:
        respelt = [
            pa.array(line.translate(self._spelling).split())
            for line in _join_into_lines(words)
        ]
        coded = pc.dictionary_encode(
            pa.chunked_array(respelt, pa.string())
        ).combine_chunks()
        encode = self._model_only.encode_batch_fast
        each_line = (
            encode([line])[0].ids for line in _join_into_lines(coded.dictionary)
        )
        ids = np.fromiter(itertools.chain.from_iterable(each_line), np.uint32)
        bounds = np.r_[0, np.flatnonzero(np.isin(ids, self._word_ends)) + 1].astype(
            np.int32
        )
        return pa.ListArray.from_arrays(bounds, ids).take(coded.indices)


def _join_into_lines(words: pa.Array) -> list[str]:
    """The words joined by spaces, in lines of a size that suits one call."""
    bounds = [
        *(part.start for part in slice_by_size(byte_sizes(words), _BYTES_PER_CALL)),
        len(words),
    ]
    lines = pa.ListArray.from_arrays(bounds, words.cast(pa.string()))
    return pc.binary_join(lines, " ").to_pylist()
