"""Batch tokenization with a cache, so that each distinct word is tokenized only once."""

import string
from collections.abc import Container
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ridelens.llm.arrays import RaggedArray
from ridelens.llm.workers import as_strings, text_chunks

_LETTERS = string.ascii_letters.encode()
_SPACES = string.whitespace.encode()

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}

# Input limit per call: the tokenizer needs about 100 times its input size in memory.
_CALL_BYTES = 1 << 18

# When the cached words and ids exceed this size, the newer half is evicted, as those words tend to be rarer.
_MEMORY_BYTES = 24 << 20


class WordwiseEncoder:
    """A much faster way to compute the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    With a byte-level tokenizer, a token never extends past a word's last letter or into the next word's leading
    whitespace. Texts are split at these boundaries, and only uncached parts are encoded. With any other kind of
    tokenizer, texts are encoded without splitting.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cuts_words = self._is_plain_byte_level()
        self._parts = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the uint32 token ids of each text. Null texts produce no tokens."""
        content = RaggedArray.of_binary(texts)
        is_split = np.zeros(len(content.values) + 1, bool)
        if self._cuts_words:
            is_split[1:-2] = self._safe_cuts(content.values.tobytes())
            # One text's trailing whitespace is not leading whitespace for the next text's first word.
            is_split[content.offsets - 1] = False
        is_split[content.offsets] = True
        splits = np.flatnonzero(is_split)

        if self._parts.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._parts, self._ids = (
                cached[: len(cached) // 2] for cached in (self._parts, self._ids)
            )
        # Dictionary encoding orders values by first occurrence, so cached parts keep their indices.
        n_cached = len(self._parts)
        indexed = pa.concat_arrays(
            [self._parts, RaggedArray(content.values, splits).to_binary()]
        ).dictionary_encode()
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_each(indexed.dictionary[n_cached:])]
        )
        self._parts = indexed.dictionary
        ids = self._ids.take(indexed.indices[n_cached:])
        return RaggedArray(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(splits, content.offsets)],
        )

    def _safe_cuts(self, content: bytes) -> np.ndarray:
        """For each byte except the first and last, return whether splitting before it preserves the token ids."""

        def is_in(byte_values: Container[int]) -> np.ndarray:
            return np.frombuffer(
                content.translate(bytes(byte in byte_values for byte in range(256))),
                bool,
            )

        word_starts = (
            set(range(0x21, 0x100))
            - _SPACE_LEAD_BYTES
            - {token[0] for token in self._added}
        )
        word_delimiters = set(range(0x80)).difference(_LETTERS, *self._added)
        is_leading_space = is_in(_SPACES)[1:-1] & is_in(word_starts)[2:]
        return is_leading_space | (is_in(_LETTERS)[:-2] & is_in(word_delimiters)[1:-1])

    def _encode_each(self, parts: pa.Array) -> pa.LargeListArray:
        ids = [np.empty(0, np.uint32)]
        lengths = np.zeros(len(parts), np.int64)
        for rows in text_chunks(parts, _CALL_BYTES):
            encoding = self._tokenizer.encode(
                as_strings(parts[rows]), is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths[rows] = np.bincount(
                np.array(encoding.word_ids, np.intp), minlength=rows.stop - rows.start
            )
        encoded = RaggedArray.of_lengths(np.concatenate(ids), lengths)
        return pa.LargeListArray.from_arrays(encoded.offsets, encoded.values)

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and not any(
                character.isspace()
                for token in added_tokens
                for character in token.content
            )
        )


@cache
def load_encoder(path: str) -> WordwiseEncoder:
    """Load the encoder for a ``tokenizers`` file, once per process."""
    return WordwiseEncoder(path)
