"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sqlferry.llm.frames import Batches, map_batches, text_column
from sqlferry.llm.texts import (
    Texts,
    build_byte_table,
    lengths_to_offsets,
    iter_text_blocks,
)

TOKEN_DTYPE = np.dtype("<u4")

_CACHED_WORDS, _WORDS_PER_CALL = 500_000, 256
_SPACE, _LETTER, _MARK = 1, 2, 4
_WORD_SEPARATOR = " \x01 "
_PROBE_TEXT = " A Red  fox's DEN,\tdug\n\nin 1984, isn't Ünïcode!\r\n" + " ".join(
    f"a{m}b{m}" for m in string.punctuation
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append the EOS token ``end_id``, and split the result into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``token_ids``
    (packed little-endian uint32). Null or empty text produces only the EOS token. Duplicate rows each produce their own
    pieces, null ids are preserved, other columns are ignored, and empty input gives empty output.

    ``tokenizer_path`` is a local file in the ``tokenizers`` library's format; its contents are shipped to executors.
    """
    if max_tokens < 1:
        raise ValueError("A piece must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")

    def tokenize_partition(batches: Batches) -> Iterator[list]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for texts, rows in iter_text_blocks(batches):
            encoder = encoder or Encoder(tokenizer_json)
            ids, offsets = encoder.encode(texts)
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            piece_counts = -(-np.diff(offsets) // max_tokens)
            doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(piece_counts)[doc_indices]
            )
            bounds = np.append(
                offsets[doc_indices] + piece_indices * max_tokens, len(ids)
            )
            pieces = Texts(ids.tobytes(), bounds * TOKEN_DTYPE.itemsize).to_arrow()
            yield [
                rows["doc_id"].take(doc_indices),
                piece_indices,
                piece_indices * max_tokens,
                np.diff(bounds),
                pieces,
            ]

    texts = docs.select(F.col("doc_id").cast("bigint"), text_column())
    return map_batches(
        texts,
        "doc_id bigint, piece int, start bigint, length bigint, token_ids binary",
        tokenize_partition,
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per word when doing so does not change the output.

    Caching is safe for tokenizers that ignore case and whitespace and split on punctuation. This is detected with a
    probe text; any other tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        punctuation_pattern = "|".join(
            re.escape(char) for char in string.punctuation if char not in added_chars
        )
        self._kinds = build_byte_table(
            rb"[ \t\r\n]", rb"[A-Za-z]", punctuation_pattern.encode()
        )
        self._divider = self._ids_of(_WORD_SEPARATOR)
        self._cache: dict[bytes, bytes] = {}
        per_word_ids, _ = self._encode_words(Texts.of(pa.array([_PROBE_TEXT])))
        self.goes_by_word = " " not in added_chars and np.array_equal(
            per_word_ids, self._ids_of(_PROBE_TEXT)
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if self.goes_by_word:
            return self._encode_words(texts)
        ids = [
            self._ids_of(text.decode(errors="replace"))
            for text in texts.to_arrow().to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_DTYPE,
        )

    def _encode_words(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        classes = texts.classes(self._kinds)
        in_word = classes != _SPACE
        is_word_start = np.zeros(len(classes) + 1, bool)
        is_word_start[1:-1] = (classes[:-1] == _SPACE) | (
            (classes[:-1] == _LETTER) & (classes[1:] == _MARK)
        )
        is_word_start[texts.offsets] = True
        is_word_start = is_word_start[:-1] & in_word
        word_bytes = texts.codes()[in_word]
        words = Texts(
            word_bytes.tobytes(),
            np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
        )
        words = words.to_arrow().dictionary_encode()

        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        ids = self._look_up(
            [word.lower() if word.isalpha() else word for word in unique_words]
        )
        encoded = Texts.of(pa.array(ids, pa.large_binary()).take(words.indices))
        offsets = encoded.offsets[
            np.searchsorted(np.flatnonzero(is_word_start), texts.offsets)
        ]
        return np.frombuffer(encoded.data, TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each word, encoding any cache misses.

        Words of only a-z need no normalization or pre-tokenization, so they go directly to the model.
        """
        if len(self._cache) > _CACHED_WORDS:
            self._cache.clear()
        cached_ids = list(map(self._cache.get, words))
        model = self._tokenizer.model
        non_alpha_words = []
        for word in {word for word, ids in zip(words, cached_ids) if ids is None}:
            if word.isalpha():
                ids = [token.id for token in model.tokenize(word.decode())]
                self._cache[word] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                non_alpha_words.append(word)
        for start in range(0, len(non_alpha_words), _WORDS_PER_CALL):
            self._learn(non_alpha_words[start : start + _WORDS_PER_CALL])
        return [
            self._cache[word] if ids is None else ids
            for word, ids in zip(words, cached_ids)
        ]

    def _learn(self, words: list[bytes]) -> None:
        """Encode and cache words in one call, joined by a separator, or individually if the separator is ambiguous."""
        ids = self._ids_of(
            _WORD_SEPARATOR.encode().join(words).decode(errors="replace")
        )
        separators = (
            np.flatnonzero(ids == self._divider).tolist()
            if len(self._divider) == 1
            else []
        )
        if len(separators) == len(words) - 1:
            encoded = [
                ids[start + 1 : stop]
                for start, stop in zip([-1, *separators], [*separators, len(ids)])
            ]
        else:
            encoded = [self._ids_of(word.decode(errors="replace")) for word in words]
        self._cache.update(zip(words, map(np.ndarray.tobytes, encoded)))
