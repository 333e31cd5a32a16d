"""The array code that runs inside tasks, against plain versions."""

import itertools
import math
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cutline.llm import (
    differencing,
    direct_codes,
    edits,
    markov,
    prefix_free,
    recurrent,
)
from cutline.llm.arrays import get_string_buffers, lengths_to_offsets
from cutline.llm.line_dedup import block_masks
from cutline.llm.prefix_tree import spanning_links
from cutline.llm.quality import binomial_upper_bound
from cutline.llm.suffixes import sort_suffixes
from cutline.llm.tokenizer import Encoder, resolve_vocabulary_path
from cutline.llm.words import split_words
from tests.llm.texts import (
    edited,
    find_connected_components,
    levenshtein,
    generate_text,
    words_of,
)

no_deadline = settings(deadline=None, database=None)
TOKENIZER_FRAGMENTS = [*" \n\t.,'asAÉßİΣ5你 　́\x1c", " a", "'ll", "<|endoftext|>"]


def text_list_strategy(bits):
    return st.lists(
        st.lists(st.sampled_from(bits), max_size=30).map("".join), max_size=6
    )


def rows(values, offsets):
    return [list(values[first:stop]) for first, stop in itertools.pairwise(offsets)]


@no_deadline
@given(text_list_strategy("aB É\n\t\x00"))
def test_words_are_split_as_by_a_pattern(texts):
    vocabulary, codes, offsets = split_words(
        pa.array(["cut off", *texts])[1:], lower=True
    )
    words = [word.decode() for word in vocabulary.take(codes).to_pylist()]
    assert rows(words, offsets) == list(map(words_of, texts))


@cache
def encoder_and_library(name):
    path = resolve_vocabulary_path(name)
    return Encoder(Path(path).read_text(encoding="utf-8"), 7), Tokenizer.from_file(path)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(no_deadline, max_examples=500)
@given(text_list_strategy(TOKENIZER_FRAGMENTS))
def test_ids_are_those_of_the_library(name, texts):
    encoder, library = encoder_and_library(name)
    expected = [
        library.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert rows(*encoder.encode(pa.array(texts, pa.string()))) == expected


def test_a_tokenizer_whose_tokens_span_words_gets_whole_texts():
    library = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    library.add_tokens(["New York"])
    ids, _ = Encoder(library.to_str(), 7).encode(pa.array(["in New York"]))
    assert ids.tolist() == library.encode("in New York").ids + [7]


@no_deadline
@given(text_list_strategy(["a", "b", "abab" * 3]), st.integers(1, 60))
def test_suffixes_are_sorted_and_ranked_to_a_depth(texts, depth):
    order, ranks = sort_suffixes(
        *get_string_buffers(pa.array(texts, pa.string())), depth
    )
    suffixes = [text[at : at + depth] for text in texts for at in range(len(text))]
    in_order = sorted(suffixes)
    assert [suffixes[at] for at in order] == in_order
    assert ranks.tolist() == list(map(in_order.index, suffixes))


@no_deadline
@given(
    text_list_strategy(
        ["a", "ab" * 9, *(generate_text(seed, 12) for seed in range(4))]
    ),
    st.integers(1, 200),
)
def test_the_parse_gives_the_suffix_order_and_all_repeats(texts, width):
    data, offsets = get_string_buffers(pa.array(texts, pa.string()))
    bounds = itertools.pairwise(offsets)
    starts = [at for first, stop in bounds for at in range(first, stop - width + 1)]
    windows = {at: data[at : at + width].tobytes() for at in starts}
    order = prefix_free.order_suffixes(data, offsets, width).positions
    assert [windows[at] for at in order] == sorted(windows.values())
    counts = Counter(windows.values())
    repeated = np.flatnonzero(prefix_free.find_repeated_windows(data, offsets, width))
    assert repeated.tolist() == [at for at in starts if counts[windows[at]] > 1]


def test_repetitive_text_has_a_small_dictionary_and_parse():
    data, offsets = get_string_buffers(pa.array([generate_text(1, 500) * 10] * 10))
    parse = prefix_free.parse_texts(data, offsets)
    assert len(parse.dictionary) + len(parse.codes) < len(data) / 20


@no_deadline
@given(st.integers(0, 3000), st.integers(1, 32), st.integers(0, 99))
def test_every_code_can_be_read_on_its_own(size, bits, seed):
    chance = np.random.default_rng(seed)
    values = (2 ** (chance.random(size) ** 3 * bits) - 1).astype("<u4")
    codes = direct_codes.DirectCodes(direct_codes.encode(values))
    wanted = chance.permutation(size)
    assert codes.all().tolist() == values.tolist()
    assert codes.at(wanted).tolist() == values[wanted].tolist()


def test_small_values_take_few_bits():
    values = np.where(np.arange(10_000) % 100, 5, 50_000).astype("<u4")
    assert direct_codes.encode(values).nbytes * 8 < 5 * len(values)


def test_differencing_gives_the_textbook_partitions():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(
        np.bincount(differencing.partition_by_differencing(sizes, 2), sizes)
    ) == [14, 16]
    assert sorted(
        np.bincount(differencing.partition_by_differencing(sizes, 3), sizes)
    ) == [8, 11, 11]


def test_the_window_count_rises_when_capacity_is_exceeded():
    assert len(set(differencing.pack_windows(np.array([4] * 5), 10))) == 3


@no_deadline
@given(st.lists(st.integers(1, 50), min_size=1, max_size=60))
def test_no_window_is_empty_or_overfull(sizes):
    loads = np.bincount(differencing.pack_windows(np.array(sizes), 50), sizes)
    assert 0 < loads.min() <= loads.max() <= 50


@no_deadline
@given(text_list_strategy(["a", "b", "é", "abcdefgh"]), st.integers(0, 100))
def test_edit_similarity_is_exact(texts, percent):
    for first, second in itertools.pairwise(texts):
        distance = levenshtein(first, second)
        longest = max(len(first), len(second))
        assert edits.edit_distance(first, second) == distance
        assert edits.are_similar(first, second, percent) == (
            100 * (longest - distance) >= percent * longest
        )


@no_deadline
@given(st.integers(0, 999), st.integers(0, 12), st.integers(0, 60), st.integers(0, 60))
def test_a_limited_distance_is_exact_up_to_its_limit(seed, n_edits, n_moved, n_cut):
    first = generate_text(seed, 45)
    changed = edited(generate_text(seed, 45), seed, n_edits)
    second = changed[n_moved + n_cut :] + changed[:n_moved]
    distance = levenshtein(first, second)
    for limit in (0, distance // 2, max(distance - 1, 0), distance, distance + 1, 999):
        assert edits.edit_distance(first, second, limit) == min(distance, limit + 1)
        assert edits.edit_distance(second, first, limit) == min(distance, limit + 1)


@pytest.mark.parametrize("length", [16_000, 100_000])
def test_shifted_text_is_judged_alike_at_every_length(length):
    line = generate_text(1, 20_000)[:length]
    for percent_moved, is_similar in [(8, True), (12, False)]:
        cut = length * percent_moved // 100
        assert edits.are_similar(line, line[cut:] + line[:cut], 80) == is_similar


def test_very_long_lines_are_compared_in_bounded_time():
    line = generate_text(1, 100_000)
    assert edits.are_similar(line, edited(line, 1, 500), 80)
    assert not edits.are_similar(line, generate_text(2, 100_000), 80)


@no_deadline
@given(
    st.sets(st.integers(0, 63), max_size=3), st.sampled_from([0, 10**6, 10**9, 10**12])
)
def test_close_fingerprints_share_a_block_key_at_every_size(flipped, n_lines):
    difference = sum(1 << bit for bit in flipped)
    assert any(mask & difference == 0 for mask in block_masks(n_lines, 3))


@no_deadline
@given(
    st.lists(st.sets(st.integers(0, 11)), min_size=1, max_size=25), st.integers(1, 100)
)
def test_the_prefix_tree_connects_what_all_pairs_connect(shared, percent):
    sets = [
        own | {-at} if at % 3 == 0 or not own else own
        for at, own in enumerate(shared, 1)
    ]

    def are_similar(one, other):
        return 100 * len(one & other) >= percent * len(one | other)

    elements = [np.array(sorted(own), np.int64) for own in shared]
    links = set(map(frozenset, spanning_links(elements, list(map(len, sets)), percent)))
    assert all(are_similar(sets[one], sets[other]) for one, other in links)
    assert find_connected_components(
        range(len(sets)), lambda *ends: set(ends) in links
    ) == find_connected_components(sets, are_similar)


def test_the_recursions_equal_a_sum_over_all_paths():
    shape = markov.Chain(np.zeros(2), np.zeros((2, 2)), np.zeros((2, 3)))
    chain = shape.refitted(np.random.default_rng(0).random(12))
    sequences = [[0, 2], [1], [2, 2, 0, 1, 1], [1, 0, 0]]
    likelihoods = []
    counts = markov.Chain(*map(np.zeros_like, shape))
    for symbols in sequences:
        paths = np.array(list(itertools.product(range(2), repeat=len(symbols))))
        chances = chain.initial[paths[:, 0]] * chain.emissions[paths, symbols].prod(
            axis=1
        )
        chances *= chain.transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        likelihoods.append(math.log10(chances.sum()))
        for path, share in zip(paths, chances / chances.sum()):
            counts.initial[path[0]] += share
            np.add.at(counts.transitions, (path[:-1], path[1:]), share)
            np.add.at(counts.emissions, (path, symbols), share)
    lengths = np.array(list(map(len, sequences)))
    lanes = markov.pack_sequences(
        np.concatenate(sequences), lengths_to_offsets(lengths)[:-1], lengths
    )
    assert markov.log10_likelihoods(chain, lanes) == pytest.approx(likelihoods)
    assert markov.expected_counts(chain, lanes).flat() == pytest.approx(
        counts.flat(), rel=1e-4
    )


def test_gradients_equal_finite_differences():
    chance = np.random.default_rng(0)
    shapes = recurrent.init_weights(3, 2, chance)
    weights = {
        name: chance.normal(size=values.shape) for name, values in shapes.items()
    }
    inputs = chance.normal(size=(5, 3, 4))
    labels = np.array([1, 0, 0, 1])

    def loss():
        logits = recurrent.logits(weights, inputs)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    found, d_inputs = recurrent.gradients(weights, inputs, labels)
    for values, gradient in [
        (inputs, d_inputs),
        *zip(weights.values(), found.values()),
    ]:
        for at in np.ndindex(values.shape):
            before = loss()
            values[at] += 1e-7
            assert (loss() - before) / 1e-7 == pytest.approx(gradient[at], abs=1e-5)
            values[at] -= 1e-7


def test_binomial_bounds_are_those_of_clopper_and_pearson():
    assert binomial_upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05**0.01)
    assert binomial_upper_bound(5, 20, 0.025) == pytest.approx(0.49105, abs=1e-5)
    assert binomial_upper_bound(0, 0, 0.05) == binomial_upper_bound(3, 3, 0.05) == 1
