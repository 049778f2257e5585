"""Numerical core of a hashed maximum-entropy language model with a class-factored softmax.

Tokens are frequency ranks, with 0 as the end-of-text token. A token is predicted by the branch
choices on its path through the ``word_classes`` tree. Each choice is a softmax over the unigram log
probabilities plus one row of weights per history feature. Rows are located by hashing the history's
words into a table (Goodman, *Classes for fast maximum entropy training*, 2001; Mikolov et al.,
*Strategies for training large scale neural network language models*, 2011). A ``MaxEnt`` holds one
block of that table; see ``weight_blocks``. A row may start at any offset, so contexts whose rows
overlap do not share weights for the same words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from scenecat.llm.arrays import GOLDEN_RATIO_64, hash_combine
from scenecat.llm.word_classes import SAMPLING_SLOTS, WIDTH, TreePaths, Priors

BLOCK_WEIGHTS = 1 << 22

# Token lags used by each feature: a bigram, a trigram and two skip-grams.
_FEATURE_LAGS = ((1,), (1, 2), (2,), (3,))
_MAX_LAG = max(map(max, _FEATURE_LAGS))

# Tokens per hashing batch, choices per gradient step, and rows of odds that fit in the CPU cache.
_BATCH_TOKENS = 1 << 13
_STEP_CHOICES = 1 << 10
_CACHED_ROWS = 512

# Number of batches whose tree paths are computed together.
_SPAN_BATCHES = 40

# Low bits of the two preceding tokens used as the sort key when scoring. Does not affect scores.
_CONTEXT_BITS = 20

_NUM_NEGATIVES = 3
_NUM_CANDIDATES = 1 + _NUM_NEGATIVES
_MAX_WEIGHT = 8.0

# Multiplying by this matrix sums over the candidates of each choice.
_ONES = np.ones((_NUM_CANDIDATES, _NUM_CANDIDATES), np.float32)


@dataclass(frozen=True)
class MaxEnt:
    """Unigram priors for every choice, and the feature weights that adjust them for context."""

    priors: Priors
    weights: np.ndarray

    @classmethod
    def unigram(
        cls, probabilities: np.ndarray, repeats: np.ndarray | int = 1
    ) -> "MaxEnt":
        """Create an untrained model in which each probability applies to ``repeats`` ranks.

        Any later rank is an unseen word and gets the remaining probability mass.
        """
        priors = Priors.of_runs(
            probabilities, np.broadcast_to(repeats, len(probabilities))
        )
        return cls(priors, np.zeros(BLOCK_WEIGHTS, np.float32))

    def gains(self, ranks: np.ndarray, history: np.ndarray | None = None) -> np.ndarray:
        """Return each token's exact log10 probability given ``history``, minus its unigram value.

        If ``history`` is omitted, ``ranks`` must be a concatenation of complete texts.
        """
        history = build_histories(ranks) if history is None else history
        order = _argsort_by_context(history)
        batch_gains = [np.empty(0)]
        for token_idx, weight_rows, node, choice in self._batches(
            ranks[order], history.take(order, axis=1)
        ):
            batch_gains.append(
                np.bincount(
                    token_idx, np.log10(self._ratios(weight_rows, node, choice))
                )
            )
        gains = np.empty(len(ranks))
        gains[order] = np.concatenate(batch_gains)
        return gains

    def learn(
        self, ranks: np.ndarray, history: np.ndarray, learning_rate: float, seed: int
    ) -> np.ndarray:
        """Run one AdaGrad pass over the tokens and their ``history``, and return the weight deltas.

        Uses a sampled softmax of the true choice against a few negative samples. Each weight is
        updated at most once per step, which keeps the most frequent contexts from overshooting.
        """
        # Pack each weight and its sum of squared gradients into a complex number for one lookup.
        state = self.weights.astype(np.complex64)
        state.imag = 1
        sampling_table, corrections = self.priors.rivals
        rng = np.random.default_rng(seed)
        for _, weight_rows, node, choice in self._batches(ranks, history):
            sampled_slots = rng.integers(
                SAMPLING_SLOTS, size=(_NUM_NEGATIVES, len(node))
            )
            sampled_slots += node * SAMPLING_SLOTS
            targets = choice.astype(sampling_table.dtype)
            candidates = np.column_stack([*sampling_table.take(sampled_slots), targets])
            is_negative = candidates != np.column_stack([targets] * _NUM_CANDIDATES)
            for step in _chunk_slices(len(node), _STEP_CHOICES):
                step_candidates = candidates[step].ravel().astype(np.intp)
                logit_offsets = corrections.take(
                    (node[step] * WIDTH).repeat(_NUM_CANDIDATES) + step_candidates
                )
                weight_indices = weight_rows[:, step].repeat(_NUM_CANDIDATES, axis=1)
                weight_indices += step_candidates
                step_state = state.take(weight_indices, mode="wrap")
                gradient = _log_loss_gradient(
                    step_state.sum(axis=0).real + logit_offsets, is_negative[step]
                )
                step_state += gradient * gradient * 1j
                step_state -= learning_rate * gradient / np.sqrt(step_state.imag)
                state[weight_indices.ravel()] = step_state.ravel()
        new_weights = state.real.clip(-_MAX_WEIGHT, _MAX_WEIGHT)
        return np.subtract(new_weights, self.weights, out=new_weights)

    @cached_property
    def _factors(self) -> np.ndarray:
        """Sliding-window view of ``exp(weights)``, with each row as one item for fast copying."""
        factors = np.exp(self.weights, dtype=np.float32)
        return np.ndarray(
            len(factors) - WIDTH, f"V{4 * WIDTH}", factors, strides=factors.strides
        )

    def _ratios(
        self, weight_rows: np.ndarray, node: np.ndarray, choice: np.ndarray
    ) -> np.ndarray:
        """Return the ratio of each choice's probability to its prior."""
        factors = self._factors
        prior_table = self.priors.table
        chosen_odds, normalizers = np.empty((2, len(node)), np.float32)
        flat_indices = np.resize(np.arange(_CACHED_ROWS) * WIDTH, len(node)) + choice
        first_feature, *other_features = weight_rows
        for chunk in _chunk_slices(len(node), _CACHED_ROWS):
            odds = factors[first_feature[chunk]].view(np.float32)
            for feature in other_features:
                odds *= factors[feature[chunk]].view(np.float32)
            np.vecdot(
                odds.reshape(-1, WIDTH),
                prior_table.take(node[chunk], axis=0),
                out=normalizers[chunk],
            )
            chosen_odds[chunk] = odds[flat_indices[chunk]]
        return chosen_odds / normalizers

    def _batches(
        self, ranks: np.ndarray, history: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of each choice's token index, feature weight rows, prior row and target."""
        for span in _chunk_slices(len(ranks), _SPAN_BATCHES * _BATCH_TOKENS):
            paths = TreePaths(ranks[span], self.priors)
            for batch in _chunk_slices(len(ranks[span]), _BATCH_TOKENS):
                token_idx, node, prior_rows, choice = paths.choices(batch)
                context = history[:, span][:, batch].astype(np.uint64)
                feature_hashes = [
                    hash_combine(salt, *(context[lag - 1] for lag in lags))
                    for salt, lags in enumerate(_FEATURE_LAGS)
                ]
                weight_rows = np.take(feature_hashes, token_idx, axis=1)
                weight_rows += node.view(np.uint64)
                weight_rows *= GOLDEN_RATIO_64
                weight_rows >>= 32
                weight_rows *= len(self.weights) - WIDTH
                weight_rows >>= 32
                yield token_idx, weight_rows.view(np.int64), prior_rows, choice


def build_histories(
    tokens: np.ndarray, positions: np.ndarray | None = None
) -> np.ndarray:
    """Return the tokens preceding ``positions`` (default: all), with one row per lag.

    Lags before the start of a text are 0. ``tokens`` must be a concatenation of complete texts, so
    that the last token is also an end token.
    """
    history = np.empty(
        (_MAX_LAG, len(tokens if positions is None else positions)), tokens.dtype
    )
    for lag, row in enumerate(history, 1):
        row[:] = (
            np.roll(tokens, lag)
            if positions is None
            else tokens.take(positions - lag, mode="wrap")
        )
    for row in range(1, _MAX_LAG):
        history[row] *= history[row - 1] != 0
    return history


def _chunk_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def _argsort_by_context(history: np.ndarray) -> np.ndarray:
    """Return indices that group equal contexts together, for cache locality of their weight rows.

    The indices are packed into the low bits of the keys, as a plain sort is faster than ``argsort``.
    """
    count = history.shape[1]
    index_mask = (1 << count.bit_length()) - 1
    keys = history[0].astype(np.int64) << _CONTEXT_BITS
    keys |= history[1].astype(np.int32) & ((1 << _CONTEXT_BITS) - 1)
    keys <<= count.bit_length()
    keys |= np.arange(count)
    keys.sort()
    return keys & index_mask


def _log_loss_gradient(logits: np.ndarray, is_negative: np.ndarray) -> np.ndarray:
    """Return the log loss gradient. The target comes last; samples equal to it count toward it."""
    odds = np.exp(np.minimum(np.maximum(logits, -80), 80)).reshape(is_negative.shape)
    odds *= is_negative / (odds @ _ONES)
    odds[:, -1] = odds @ -_ONES[0]
    return odds.ravel()
