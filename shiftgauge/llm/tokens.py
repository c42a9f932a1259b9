"""Encode text as token ids using a Hugging Face ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shiftgauge.llm.arrays import to_binary_array, lengths_to_offsets, ranges
from shiftgauge.sources import files

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

# Limits for each Python worker's word cache, kept across batches so common words are encoded once.
_REMEMBERED_WORDS = 600_000
_WORD_CACHE_BYTES = 16 * 2**20

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast[str]
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int = 0) -> Encoder:
        """Load and broadcast a tokenizer JSON file. A path without a scheme is driver-local."""
        uri = path if ":/" in path else f"file://{os.path.abspath(path)}"
        return cls(spark.sparkContext.broadcast(files.read_text(spark, uri)), end_id)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and document offsets, appending ``end_id`` to each text.

        No other special tokens are added. Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        ids, offsets = _load_worker_tokenizer(self.definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _FullTextTokenizer:
    """Encodes each text without splitting it first, which works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = (text.decode(errors="replace") for text in texts)
        ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )


class _CachedWordTokenizer:
    """Caches token ids per word, giving the same ids as full-text encoding several times faster.

    Byte-level BPE starts a new token at any space or line feed followed by a non-whitespace
    character, so the segments between these boundaries can be encoded independently.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.opens_word = np.arange(256) > ord(" ")
        added_lead_bytes = [
            ord(token.content[0])
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.opens_word[_UNICODE_SPACE_LEAD_BYTES + added_lead_bytes] = False
        self.words = pa.array([], pa.binary())
        self.ids = np.empty(0, ID_TYPE)
        self.bounds = lengths_to_offsets([])

    @staticmethod
    def suits(definition: dict) -> bool:
        """Return whether the tokenizer is plain byte-level BPE, for which word caching is safe."""
        pre_tokenizer = definition["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and definition["normalizer"] is None
            and definition["model"].get("type") == "BPE"
            and not any(map(definition["model"].get, unsupported_options))
            and all(
                all("!" <= character <= "~" for character in token["content"])
                and not (token["lstrip"] or token["rstrip"] or token["single_word"])
                for token in definition["added_tokens"]
            )
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        content = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        separators = np.flatnonzero(
            (content[:-1] == ord(" ")) | (content[:-1] == ord("\n"))
        )
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[separators[self.opens_word[content[separators + 1]]]] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        cache_indices = self._look_up(to_binary_array(content, word_offsets))
        starts = self.bounds[cache_indices]
        counts = self.bounds[cache_indices + 1] - starts
        return (
            self.ids[ranges(starts, counts)],
            lengths_to_offsets(counts)[word_offsets.searchsorted(text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words."""
        while (
            len(self.words) > _REMEMBERED_WORDS or self.words.nbytes > _WORD_CACHE_BYTES
        ):
            # Evict the newer half, since common words tend to be cached first.
            self.words = self.words[: len(self.words) // 2]
            self.bounds = self.bounds[: len(self.words) + 1]
            self.ids = self.ids[: self.bounds[-1]]
        n_cached = len(self.words)
        dict_array = pa.concat_arrays([self.words, words]).dictionary_encode()
        ids, end_offsets = self._encode_new(
            dict_array.dictionary[n_cached:].to_pylist()
        )
        self.words = dict_array.dictionary
        self.bounds = np.concatenate([self.bounds, len(self.ids) + end_offsets])
        self.ids = np.concatenate([self.ids, ids])
        return dict_array.indices.to_numpy()[n_cached:]

    def _encode_new(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and each word's end offset, derived from token byte lengths."""
        decoded = [word.decode(errors="replace") for word in words]
        options = {"is_pretokenized": True, "add_special_tokens": False}
        id_batches = (
            self.tokenizer.encode_batch_fast([batch], **options)[0].ids
            for batch in batched(decoded, 256)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), ID_TYPE)
        word_ends = lengths_to_offsets([len(word.encode()) for word in decoded])[1:]
        return ids, lengths_to_offsets(self.token_bytes[ids]).searchsorted(word_ends)


@lru_cache(maxsize=1)
def _load_worker_tokenizer(
    definition: str,
) -> _CachedWordTokenizer | _FullTextTokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _CachedWordTokenizer
        if _CachedWordTokenizer.suits(json.loads(definition))
        else _FullTextTokenizer
    )(tokenizer)
