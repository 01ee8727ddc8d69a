"""Run a `tokenizers` model inside a task, caching token IDs per word when the result is the same."""

import json
import os
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from blockflow.llm.arrays import binary_array, byte_view, iter_text_chunks

ID_TYPE = np.dtype("<u4")

_MAX_REMEMBERED_BYTES = 24 << 20
_BYTES_PER_CALL = 1 << 16

# A single word of Latin, Greek or Cyrillic letters, classified the same in all Unicode versions.
_PLAIN_WORD_PATTERN = r"\A ?[^\PL\x{0530}-\x{10FFFF}]+\z"

# Byte-level models map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = [
    0x100 + _UNPRINTABLE.index(n) if n in _UNPRINTABLE else n for n in range(256)
]


class WordEncoder:
    """Encodes texts as serialised token IDs.

    A byte-level tokenizer splits text into words before merging, so a word's IDs are independent
    of its context and can be cached. Other tokenizers encode the full text.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _splits_into_words(config)
        added_token_chars = "".join(
            token["content"] for token in config["added_tokens"]
        )
        self._ends_word = _build_byte_mask(
            set(string.punctuation + "\n") - set(added_token_chars)
        )
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token IDs without adding special tokens. Nulls are treated as empty."""
        if not self._by_word:
            return _serialize_ids(self._encode_whole(texts.fill_null("")))
        data, offsets = byte_view(texts)
        boundaries = self._cuts(data, offsets)
        words = binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        ids, word_offsets = byte_view(
            self._recall(words.dictionary).take(words.indices)
        )
        return binary_array(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find offsets where the tokenizer is guaranteed to split, using only ASCII bytes.

        Boundaries occur before a space adjacent to a visible character, between a letter and
        punctuation, and after a newline between two visible characters.
        """
        is_visible = (data > 0x20) & (data < 0x7F)
        is_letter = (data | 0x20) - ord("a") < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & self._ends_word[data[1:]]
        is_boundary[1:-2] |= (data[1:-1] == ord(" ")) & (
            is_visible[:-2] | is_visible[2:]
        )
        is_boundary[2:-1] |= (
            (data[1:-1] == ord("\n")) & is_visible[:-2] & is_visible[2:]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        num_cached = len(self._words)
        merged = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = merged.dictionary
        new_ids = _serialize_ids(self._encode_words(self._words[num_cached:]))
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(merged.indices[num_cached:])

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _encode_words(self, words: pa.Array) -> Iterator[list[int]]:
        """Encode each word. Plain words skip pre-tokenization, which costs more than merging."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        fallback_ids = self._encode_whole(words.filter(pc.invert(is_plain)))
        tokenize = self._tokenizer.model.tokenize
        word_bytes = words.view(pa.binary())
        for word, plain in zip(
            word_bytes.to_pylist(), is_plain.to_pylist(), strict=True
        ):
            if plain:
                yield [
                    token.id
                    for token in tokenize(
                        word.decode("latin-1").translate(_BYTE_SYMBOLS)
                    )
                ]
            else:
                yield next(fallback_ids)

    def _encode_whole(self, texts: pa.Array) -> Iterator[list[int]]:
        for chunk in iter_text_chunks(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            yield from (encoding.ids for encoding in encodings)


def _splits_into_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            re.search(r"\s|^\w+$", token["content"])
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in config["added_tokens"]
        )
    )


def _build_byte_mask(characters: set[str]) -> np.ndarray:
    return np.isin(np.arange(256), list(map(ord, characters)))


def _serialize_ids(sequences: Iterable[list[int]]) -> pa.Array:
    ids, offsets = [], [0]
    for sequence in sequences:
        ids += sequence
        offsets.append(len(ids))
    return binary_array(np.array(ids, ID_TYPE), np.array(offsets) * ID_TYPE.itemsize)
