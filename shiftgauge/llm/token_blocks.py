"""Dictionary-encoded blocks of word tokens for language model training and scoring.

Each block stores its distinct words once as 64-bit hashes, and its tokens as indices into that
list. Counts and lookups therefore shuffle one row per distinct word in a block, not one per token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftgauge.llm.arrays import compress, decompress, one_list, ranges
from shiftgauge.llm.documents import DOC_ID, TEXT_BYTES
from shiftgauge.llm.tables import store
from shiftgauge.llm.tasks import (
    Batches,
    Columns,
    task_id_offset,
    map_batches,
    text_chunks,
)
from shiftgauge.llm.words import LOWER_CASE, TokenizedTexts

# End-of-document token. It also serves as the context for a document's first word.
END = np.uint64(0xE0D0E0D0E0D0E0D1)

_BLOCKS_SCHEMA = """
    block bigint, train_tokens bigint,
    doc_ids array<bigint>, held_out array<boolean>, lengths array<int>,
    words array<bigint>, counts array<int>, slots binary
"""


def tokenize(
    docs: DataFrame, held_out: Column | None = None, block_bytes: int = 8 * 2**20
) -> DataFrame:
    """Tokenize all documents and materialize them as blocks.

    A document's tokens are its words, with A-Z lowercased, followed by ``END``. Rows that match the
    ``held_out`` condition are scored but excluded from the training counts.
    """

    def build_blocks(batches: Batches) -> Iterator[Columns]:
        for block_id, (chunk, texts) in enumerate(
            text_chunks(batches, block_bytes), task_id_offset()
        ):
            words = TokenizedTexts.split(texts, LOWER_CASE)
            lengths = words.counts + 1
            indices, vocabulary = pd.factorize(
                np.insert(words.hashes(), words.bounds[1:], END)
            )
            is_training = np.repeat(~np.asarray(chunk["held_out"]), lengths)
            counts = np.bincount(indices[is_training], minlength=len(vocabulary))
            arrays = (
                chunk["doc_id"],
                chunk["held_out"],
                lengths,
                vocabulary.view(np.int64),
                counts,
            )
            yield [block_id], [counts.sum()], *map(one_list, arrays), [
                compress(indices)
            ]

    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    df = docs.select(
        F.expr(DOC_ID).alias("doc_id"),
        is_held_out.alias("held_out"),
        F.expr(TEXT_BYTES).alias("text"),
    )
    return store(map_batches(df, build_blocks, _BLOCKS_SCHEMA), "token-blocks")


@dataclass(frozen=True)
class Tokens:
    """Concatenated tokens of whole documents. ``words[slots]`` gives the token hashes."""

    words: np.ndarray
    slots: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, blocks: pa.RecordBatch | pa.Table, training_only: bool = False
    ) -> Tokens:
        """Decode and concatenate rows of the block table."""
        words, slots, lengths = [], [], []
        for row in range(len(blocks)):
            sizes = blocks["lengths"][row].values.to_numpy()
            indices = decompress(blocks["slots"][row])
            if training_only:
                is_training = ~np.asarray(blocks["held_out"][row].values)
                indices = indices[np.repeat(is_training, sizes)]
                sizes = sizes[is_training]
            slots.append(indices + sum(map(len, words)))
            words.append(blocks["words"][row].values.to_numpy().view(np.uint64))
            lengths.append(sizes)
        return cls(*map(np.concatenate, (words, slots, lengths)))

    def hashes(self) -> np.ndarray:
        """Return all token hashes. The last is ``END``, so index -1 is the context for index 0."""
        return self.words[self.slots]

    def context_lengths(self) -> np.ndarray:
        """Return each token's available context length, including the document start marker."""
        return ranges(1, self.lengths).astype(np.int32)
