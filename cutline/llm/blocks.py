"""Tokenize a corpus into words once, for operators that make multiple passes over it.

A block is one row holding a few megabytes of dictionary-encoded documents: a vocabulary of distinct
words, and the texts as indexes into it. Per-word data is then shuffled once per block rather than
once per occurrence, so no word becomes a hot key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from cutline.llm import corpus
from cutline.llm.arrays import to_list_array
from cutline.llm.words import Words, split_words

_BLOCK_BYTES = 4 << 20

Block = dict[str, pa.Scalar]


def build_word_blocks(
    docs: DataFrame, metadata: Column, materialize: corpus.Materializer
) -> DataFrame:
    """Materialize ``docs`` as blocks, splitting on whitespace and lowercasing ASCII letters.

    ``metadata`` is a per-document struct, stored in the ``docs`` array column. The other columns
    intended for callers are ``block`` (the block id) and ``n_words``.
    """
    texts = corpus.select_texts(docs, metadata.alias("about"))

    def encode(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for batch in corpus.split_batches(batches, _BLOCK_BYTES):
            vocabulary, codes, offsets = split_words(batch["text"], lower=True)
            list_columns = [
                to_list_array(row, [0, len(row)])
                for row in (batch["about"], vocabulary, offsets)
            ]
            yield *list_columns, [codes.astype("<i4").tobytes()], [len(codes)]

    schema = (
        f"docs array<{dict(texts.dtypes)['about']}>, vocabulary array<binary>,"
        " offsets array<bigint>, codes binary, n_words bigint"
    )
    blocks = corpus.map_batches(texts, encode, schema)
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def iter_blocks(batches: corpus.Batches) -> Iterator[tuple[Block, Words]]:
    """Yield the columns and words of each block. Runs inside a task."""
    for batch in batches:
        for row_idx in range(len(batch)):
            block = {name: batch[name][row_idx] for name in batch.schema.names}
            codes = np.frombuffer(block["codes"].as_buffer(), "<i4")
            offsets = block["offsets"].values.to_numpy()
            yield block, Words(block["vocabulary"].values, codes, offsets)
