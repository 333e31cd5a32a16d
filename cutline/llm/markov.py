"""The scaled forward-backward algorithm (Rabiner, 1989), vectorized over many sequences."""

from typing import NamedTuple

import numpy as np

from cutline.llm.arrays import lengths_to_offsets, offsets_to_row_indexes, concat_ranges

# Added to every expected count to avoid zero probabilities.
_PSEUDO_COUNT = 0.1


class Chain(NamedTuple):
    """Initial, transition and emission weights of an HMM. The matrices have one row per state."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def flat(self) -> np.ndarray:
        """Flatten all weights into one vector."""
        return np.concatenate([param.ravel() for param in self])

    def refitted(self, counts: np.ndarray) -> "Chain":
        """Return a chain of the same shape by smoothing and normalizing flattened ``counts``."""
        parts = np.split(
            counts + _PSEUDO_COUNT, np.cumsum([param.size for param in self[:-1]])
        )
        reshaped = [part.reshape(param.shape) for part, param in zip(parts, self)]
        return Chain(*(part / part.sum(axis=-1, keepdims=True) for part in reshaped))


class PackedSequences(NamedTuple):
    """Sequences in time-major order, longest first. Step ``t`` spans ``steps[t]:steps[t + 1]``."""

    symbols: np.ndarray
    sequence: np.ndarray
    steps: list[int]


def pack_sequences(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> PackedSequences:
    """Pack non-empty sequences so that one array operation advances them all by a time step."""
    n_active = np.cumsum(np.bincount(lengths)[::-1])[-2::-1]
    steps = lengths_to_offsets(n_active)
    sequence_ids = np.argsort(-lengths, kind="stable")[concat_ranges(0, n_active)]
    return PackedSequences(
        symbols[starts[sequence_ids] + offsets_to_row_indexes(steps)],
        sequence_ids,
        steps.tolist(),
    )


def log10_likelihoods(chain: Chain, packed: PackedSequences) -> np.ndarray:
    """Return the log10 likelihood of each sequence, marginalized exactly over all state paths."""
    return np.bincount(packed.sequence, np.log10(_forward(chain, packed)[1]))


def expected_counts(chain: Chain, packed: PackedSequences) -> Chain:
    """Return the expected initial-state, transition and emission counts (Baum-Welch E-step)."""
    chain = Chain(*(param.astype(np.float32) for param in chain))
    (state_probs, scales), steps = _forward(chain, packed), packed.steps
    emissions_by_symbol = np.ascontiguousarray(chain.emissions.T)
    transition_sums = np.zeros(chain.transitions.shape)
    beta = np.ones_like(state_probs[: steps[1]])
    for prev_start, start, stop in reversed(list(zip(steps, steps[1:], steps[2:]))):
        active_beta = beta[: stop - start]
        state_probs[start:stop] *= active_beta
        weighted_beta = (
            emissions_by_symbol.take(packed.symbols[start:stop], 0)
            * active_beta
            / scales[start:stop, None]
        )
        transition_sums += (
            state_probs[prev_start : prev_start + len(weighted_beta)].T @ weighted_beta
        )
        active_beta[:] = weighted_beta @ chain.transitions.T
    state_probs[: steps[1]] *= beta
    emission_counts = [
        np.bincount(packed.symbols, probs, len(emissions_by_symbol))
        for probs in state_probs.T
    ]
    return Chain(
        state_probs[: steps[1]].sum(axis=0),
        transition_sums * chain.transitions,
        np.array(emission_counts),
    )


def _forward(chain: Chain, packed: PackedSequences) -> tuple[np.ndarray, np.ndarray]:
    """Return each step's filtered state probabilities and scale, P(symbol | earlier symbols)."""
    state_probs = np.ascontiguousarray(chain.emissions.T).take(packed.symbols, 0)
    scales = np.empty(len(state_probs), state_probs.dtype)
    ones = np.ones_like(chain.initial)
    predicted = chain.initial[None]
    for start, stop in zip(packed.steps, packed.steps[1:]):
        alpha = state_probs[start:stop]
        alpha *= predicted[: stop - start]
        scales[start:stop] = scale = alpha.dot(ones)
        alpha /= scale[:, None]
        predicted = alpha.dot(chain.transitions)
    return state_probs, scales
