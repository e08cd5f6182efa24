"""A linear-chain conditional random field with two tags (Lafferty et al., 2001).

Sequences are batched into one chain whose state resets at the start of each sequence. The forward
and backward passes run as a single scan over 2x2 matrices, with depth logarithmic in the length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import cycle, islice

import numpy as np

_FILTER_BITS = 20
_MAX_LOGIT = 40.0
_LEARNING_RATE = 1.5
_MIN_STEPS = 100
_EPOCHS = 2


@dataclass(frozen=True)
class TokenChain:
    """Tokens with one column of hashed ``features`` each; ``opens`` flags sequence starts."""

    features: np.ndarray
    opens: np.ndarray


@dataclass(frozen=True)
class CrfModel:
    """CRF weights, all expressed as scores for tag 1. Each sequence starts from an implicit tag 0.

    ``weights`` has one entry for each of the sorted ``features``, plus a trailing 0 for unknown
    features. ``transitions`` has one entry per previous tag. Leaving tag 1 has no cost, so a span
    scores the same at the end of a text as in the middle.
    """

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, chain: TokenChain) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its whole sequence."""
        emissions = self.weights[self.slots(chain.features)].sum(axis=0)
        return pair_marginals(emissions, self.transitions, chain.opens)[:, 1].sum(
            axis=0
        )

    def slots(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's index in ``weights``. A bitmap prefilter avoids most searches."""
        unknown_slot = len(self.features)
        slots = np.full(features.shape, unknown_slot, dtype=np.int32)
        is_candidate = self._filter[_filter_bit(features)]
        indices = np.searchsorted(self.features, features[is_candidate])
        is_known = self.features.take(indices, mode="clip") == features[is_candidate]
        slots[is_candidate] = np.where(is_known, indices, unknown_slot)
        return slots

    @cached_property
    def _filter(self) -> np.ndarray:
        bitmap = np.zeros(1 << _FILTER_BITS, dtype=bool)
        bitmap[_filter_bit(self.features)] = True
        return bitmap


def _filter_bit(features: np.ndarray) -> np.ndarray:
    return (features >> (64 - _FILTER_BITS)).view(np.int64)


def fit_crf(examples: Sequence[tuple[TokenChain, np.ndarray]]) -> CrfModel:
    """Fit a CRF to chains with boolean tags, maximising conditional likelihood with AdaGrad.

    Each chain is one mini-batch. Only features that occur with tag 1 get a weight.
    """
    positive_features = [chain.features[:, tags].ravel() for chain, tags in examples]
    features = np.unique(
        np.concatenate([np.zeros(0, dtype=np.uint64), *positive_features])
    )
    # The model's weights and transitions are views into a single parameter vector.
    parameters = np.zeros(len(features) + 3)
    model = CrfModel(features, parameters[:-2], parameters[-2:])
    num_tokens = sum(len(tags) for _, tags in examples)
    num_positives = sum(np.count_nonzero(tags) for _, tags in examples)
    model.transitions[:] = np.log((num_positives + 1e-3) / (num_tokens + 1))

    batches = [
        (model.slots(chain.features), chain.opens, tags) for chain, tags in examples
    ]
    squared_grad_sum = np.full(len(parameters), 0.1)
    for batch in islice(cycle(batches), max(_MIN_STEPS, _EPOCHS * len(batches))):
        gradient = np.clip(_gradient(model, *batch), -1, 1)
        squared_grad_sum += gradient**2
        parameters += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return CrfModel(features, model.weights, model.transitions)


def _gradient(
    model: CrfModel, slots: np.ndarray, is_start: np.ndarray, tags: np.ndarray
) -> np.ndarray:
    """Return the observed minus the expected counts of features and transitions."""
    pair_probs = pair_marginals(
        model.weights[slots].sum(axis=0), model.transitions, is_start
    )
    residuals = tags - pair_probs[:, 1].sum(axis=0)
    feature_grad = np.bincount(
        slots.ravel(), np.tile(residuals, len(slots)), len(model.weights)
    )
    feature_grad[-1] = 0
    from_one_grad = ((tags & np.roll(tags, 1)) - pair_probs[1, 1])[~is_start].sum()
    return np.concatenate(
        [feature_grad, [residuals.sum() - from_one_grad, from_one_grad]]
    )


def pair_marginals(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return pairwise marginals: ``[i, j, t]`` is P(tag i at token t - 1, tag j at token t)."""
    potentials = np.ones((2, 2, len(emissions)))
    odds = np.exp(np.clip(emissions, -_MAX_LOGIT, _MAX_LOGIT))
    potentials[:, 1] = np.outer(np.exp(transitions), odds)
    potentials[1][:, is_start] = potentials[0][:, is_start]
    forward, backward = _forward_backward(potentials)
    potentials[1] *= forward
    potentials[:, 1] *= backward
    potentials /= potentials.sum(axis=(0, 1))
    return potentials


def _forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward message before each step and the backward one after it, as tag 1 odds."""
    length = potentials.shape[2]
    if length <= 1:
        return np.zeros(length), np.ones(length)
    if length % 2:
        potentials = np.dstack([potentials, np.eye(2)])
    left = potentials[:, :, ::2]
    right = potentials[:, :, 1::2]
    merged = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
    merged /= merged.sum(axis=(0, 1))
    alpha, beta = _forward_backward(merged)
    forward, backward = np.empty((2, potentials.shape[2]))
    forward[::2], backward[1::2] = alpha, beta
    forward[1::2] = (left[0, 1] + alpha * left[1, 1]) / (
        left[0, 0] + alpha * left[1, 0]
    )
    backward[::2] = (right[1, 0] + right[1, 1] * beta) / (
        right[0, 0] + right[0, 1] * beta
    )
    return forward[:length], backward[:length]
