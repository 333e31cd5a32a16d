"""Score documents with a hidden Markov language model trained on the corpus itself.

A state emits a symbol, and the symbol emits a word. Each frequent word has its own symbol, while
other words are hashed into shared spelling classes. The HMM therefore has a fixed size and can be
broadcast, while the word counts, which grow with the corpus, stay in a table.

Text is tokenized by splitting on whitespace and lowercasing ASCII letters. An end token,
represented by the empty string, is appended to each text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit, posexplode, struct

from cutline.llm import corpus, markov
from cutline.llm.arrays import get_string_buffers, split_ranges, mix_hashes
from cutline.llm.blocks import iter_blocks, build_word_blocks
from cutline.llm.words import Words

_END_SYMBOL = 0
# Training splits longer texts into chunks of this length so that many can be processed at once.
_TRAINING_RUN_TOKENS = 256
_INITIAL_SELF_TRANSITION_PROB = 0.98


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for the HMM size and the number of Baum-Welch training passes."""

    n_states: int = 8
    n_frequent_words: int = 2048
    n_spelling_classes: int = 2048
    passes: int = 5
    seed: int = 0


class Alphabet(NamedTuple):
    """The HMM symbols: the ``frequent`` words (end token first), then the spelling classes."""

    frequent: pa.Array
    n_classes: int

    @property
    def size(self) -> int:
        """The number of symbols."""
        return len(self.frequent) + self.n_classes

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Map words to symbols. A spelling class hashes the first two bytes and the last byte."""
        data, offsets = get_string_buffers(words)
        data = np.append(data, 0).astype(np.uint64)
        first = offsets[:-1]
        last = offsets[1:] - 1
        spelling = (
            data[first] << 16 | data[np.minimum(first + 1, last)] << 8 | data[last]
        )
        class_symbols = len(self.frequent) + (
            mix_hashes(spelling) % self.n_classes
        ).astype(np.int32)
        frequent_symbols = pc.index_in(words.cast(self.frequent.type), self.frequent)
        return pc.coalesce(frequent_symbols, pa.array(class_symbols)).to_numpy()

    def sequences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode texts as a flat symbol array, returned with each text's start and length."""
        word_symbols = self.symbols(words.vocabulary)[words.codes]
        symbols = np.insert(word_symbols, words.offsets[1:], _END_SYMBOL)
        starts = words.offsets[:-1] + np.arange(len(words.offsets) - 1)
        return symbols, starts, np.diff(words.offsets) + 1


class LanguageModel(NamedTuple):
    """A trained language model.

    A symbol emits a word with probability ``(count + 1) / symbol_totals[symbol]``, which reserves
    one count in each spelling class for out-of-vocabulary words.
    """

    word_counts: DataFrame
    n_tokens: int
    n_distinct: int
    alphabet: Alphabet
    symbol_totals: np.ndarray
    chain: markov.Chain


def fit_language_model(
    docs: DataFrame, settings: Settings = Settings()
) -> LanguageModel:
    """Train on every row of ``docs``. If it is empty, all symbols are equally likely."""
    with corpus.scratch_tables(docs.sparkSession) as materialize:
        return _fit(
            _build_blocks(docs, lit(False), materialize), settings, corpus.keep_result
        )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each row's text, including the end token, as ``score``.

    Also returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``perplexity``, and ``base_score`` (the score under a unigram model with add-one smoothing).
    A null or empty text consists of only the end token.
    """
    with corpus.scratch_tables(docs.sparkSession) as materialize:
        return _score(
            _build_blocks(docs, lit(True), materialize), model, materialize
        ).drop("held_out")


def fit_and_score(
    docs: DataFrame, held_out: Column, settings: Settings = Settings()
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, and score all rows.

    Returns the columns of ``score_documents`` plus ``held_out``. Rows are not deduplicated.
    """
    with corpus.scratch_tables(docs.sparkSession) as materialize:
        blocks = _build_blocks(docs, held_out, materialize)
        return _score(blocks, _fit(blocks, settings, materialize), materialize)


def _build_blocks(
    docs: DataFrame, held_out: Column, materialize: corpus.Materializer
) -> DataFrame:
    metadata = struct(corpus.doc_id(), coalesce(held_out, lit(False)).alias("held_out"))
    return build_word_blocks(docs, metadata, materialize)


def _is_training(docs: pa.ListScalar) -> np.ndarray:
    return ~docs.values.field("held_out").to_numpy(zero_copy_only=False)


def _fit(
    blocks: DataFrame, settings: Settings, materialize: corpus.Materializer
) -> LanguageModel:
    word_counts = materialize(_count_words(blocks))
    ranked_words = word_counts.filter("length(word) > 0").orderBy(desc("count"), "word")
    frequent = [
        b"",
        *(bytes(row.word) for row in ranked_words.take(settings.n_frequent_words)),
    ]
    alphabet = Alphabet(pa.array(frequent, pa.binary()), settings.n_spelling_classes)

    n_tokens, n_words = _count_symbols(word_counts, alphabet)
    totals = n_tokens + n_words + (np.arange(alphabet.size) >= len(frequent))
    chain = _random_chain(n_tokens, settings)
    for _ in range(settings.passes):
        chain = _baum_welch_pass(blocks, alphabet, chain)
    corpus_stats = int(n_tokens.sum()), int(n_words.sum())
    return LanguageModel(
        word_counts, *corpus_stats, alphabet, np.maximum(totals, 1), chain
    )


def _count_words(blocks: DataFrame) -> DataFrame:
    def count_words(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for block, words in iter_blocks(batches):
            is_training = _is_training(block["docs"])
            counts = np.bincount(
                words.codes[np.repeat(is_training, np.diff(words.offsets))]
            )
            yield words.vocabulary.take(np.flatnonzero(counts)), counts[counts > 0]
            yield [b""], [is_training.sum()]

    partial_counts = corpus.map_batches(
        blocks, count_words, "word binary, count bigint"
    )
    return (
        partial_counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter("count > 0")
    )


def _count_symbols(word_counts: DataFrame, alphabet: Alphabet) -> np.ndarray:
    """Count the tokens and distinct words for each symbol."""

    def count_symbols(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        totals = np.zeros((2, alphabet.size))
        for batch in batches:
            symbols = alphabet.symbols(batch["word"])
            totals[0] += np.bincount(symbols, batch["count"].to_numpy(), alphabet.size)
            totals[1] += np.bincount(symbols, minlength=alphabet.size)
        yield np.arange(totals.size), totals.ravel()

    return _sum_over_tasks(word_counts, count_symbols, 2 * alphabet.size).reshape(2, -1)


def _random_chain(symbol_counts: np.ndarray, settings: Settings) -> markov.Chain:
    """Initialize an HMM with high self-transition probabilities and randomly perturbed emissions."""
    n_states = settings.n_states
    shape = n_states, len(symbol_counts)
    emissions = (symbol_counts + 1) * np.random.default_rng(settings.seed).gamma(
        4, size=shape
    )
    return markov.Chain(
        np.full(n_states, 1 / n_states),
        np.eye(n_states) * _INITIAL_SELF_TRANSITION_PROB
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states,
        emissions / emissions.sum(axis=1, keepdims=True),
    )


def _baum_welch_pass(
    blocks: DataFrame, alphabet: Alphabet, chain: markov.Chain
) -> markov.Chain:
    def compute_expected_counts(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        counts = np.zeros_like(chain.flat())
        for block, words in iter_blocks(batches):
            symbols, starts, lengths = alphabet.sequences(words)
            if (is_training := _is_training(block["docs"])).any():
                _, *chunks = split_ranges(
                    starts[is_training], lengths[is_training], _TRAINING_RUN_TOKENS
                )
                counts += markov.expected_counts(
                    chain, markov.pack_sequences(symbols, *chunks)
                ).flat()
        yield np.arange(len(counts)), counts

    return chain.refitted(
        _sum_over_tasks(blocks, compute_expected_counts, len(chain.flat()))
    )


def _sum_over_tasks(
    df: DataFrame, count_fn: corpus.BatchTransform, size: int
) -> np.ndarray:
    """Sum the per-task vectors from ``count_fn``, collecting only the total to the driver."""
    partial_sums = corpus.map_batches(df, count_fn, "cell int, amount double")
    indexes, totals = partial_sums.groupBy("cell").sum("amount").toArrow().columns
    return np.bincount(indexes.to_numpy(), totals.to_numpy(), size)


def _score(
    blocks: DataFrame, model: LanguageModel, materialize: corpus.Materializer
) -> DataFrame:
    word_counts, n_tokens, n_distinct, alphabet, symbol_totals, chain = model
    end_count = symbol_totals[_END_SYMBOL] - 1

    def score_blocks(batches: corpus.Batches) -> Iterator[corpus.Columns]:
        for block, words in iter_blocks(batches):
            counts = np.zeros(len(words.vocabulary), np.int64)
            if block["known"].is_valid:
                codes, train_counts = block["known"].values.flatten()
                counts[codes.to_numpy()] = train_counts.to_numpy()
            symbols, starts, lengths = alphabet.sequences(words)
            log_count_sums = words.sums(np.log10(counts + 1)) + np.log10(end_count + 1)
            base_scores = log_count_sums - lengths * np.log10(n_tokens + n_distinct + 1)
            scores = markov.log10_likelihoods(
                chain, markov.pack_sequences(symbols, starts, lengths)
            )
            scores += log_count_sums - np.add.reduceat(
                np.log10(symbol_totals)[symbols], starts
            )
            token_stats = (
                lengths,
                words.sums(counts > 0) + (end_count > 0),
                [n_tokens] * len(lengths),
            )
            yield *block[
                "docs"
            ].values.flatten(), *token_stats, base_scores, scores, 10 ** (
                -scores / lengths
            )

    vocab_entries = blocks.select(
        "block", posexplode("vocabulary").alias("code", "word")
    )
    # Spark underestimates the size of an exploded table. A left join prevents it being broadcast.
    counts_by_block = vocab_entries.join(word_counts, "word", "left").groupBy("block")
    vocab_counts = materialize(
        counts_by_block.agg(
            expr("collect_list(struct(code, zeroifnull(count))) AS known")
        )
    )
    schema = (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
        " base_score double, score double, perplexity double"
    )
    with_counts = blocks.join(vocab_counts, "block", "left")
    return corpus.keep_result(corpus.map_batches(with_counts, score_blocks, schema))
