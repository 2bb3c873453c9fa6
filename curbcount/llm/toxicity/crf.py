"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with two tags.

The score of a tag sequence is the sum of its toxic tokens' feature weights, plus a transition
weight for each pair of adjacent tags. With two tags, a forward or backward message is a scalar:
the odds of toxic versus clean.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from curbcount.llm.support.learning import Adam
from curbcount.llm.toxicity.tokens import Tokens

_TOLERANCE = 1e-9
_REGULARIZATION = 0.05


def _compute_messages(
    odds: np.ndarray, is_first: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Compute each token's incoming message, as odds, from the earlier tokens in its sequence.

    The recurrence is applied to all tokens at once, then reapplied wherever the preceding message
    changed. A token's influence decays geometrically, so this converges in a few iterations
    regardless of sequence length.
    """
    messages = np.ones(len(odds))
    is_boundary = np.append(is_first, True)
    pending = np.flatnonzero(~is_first)
    while len(pending):
        prev_odds = odds[pending - 1] * messages[pending - 1]
        updated = (factors[0, 1] + factors[1, 1] * prev_odds) / (
            factors[0, 0] + factors[1, 0] * prev_odds
        )
        successors = (
            pending[abs(updated - messages[pending]) > _TOLERANCE * updated] + 1
        )
        messages[pending] = updated
        pending = successors[~is_boundary[successors]]
    return messages


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's emission odds of being toxic, and its forward and backward messages."""
    is_boundary = np.zeros(len(scores) + 1, bool)
    is_boundary[offsets] = True
    odds = np.exp(scores)
    factors = np.exp(transitions)
    backward = _compute_messages(odds[::-1], is_boundary[:0:-1], factors.T)[::-1]
    return odds, _compute_messages(odds, is_boundary[:-1], factors), backward


def compute_marginals(
    odds: np.ndarray, forward: np.ndarray, backward: np.ndarray
) -> np.ndarray:
    """Return each token's marginal probability of being toxic."""
    marginal_odds = odds * forward * backward
    return marginal_odds / (1 + marginal_odds)


@dataclass(frozen=True)
class ChainModel:
    """A linear-chain CRF with feature weights, a bias and transition weights.

    ``weights`` has one entry per known feature, plus a trailing 0 for unknown features.
    """

    known: pd.Index
    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, tokens: Tokens, tags: np.ndarray, steps: int) -> "ChainModel":
        """Maximize the tags' regularized likelihood. Only features of toxic tokens get a weight."""
        features = tokens.features()
        vocabulary = pd.Index(np.unique(features[:, tags]))
        bias = np.log([(tags.sum() + 1) / (len(tags) + 1000)])
        model = cls(vocabulary, np.zeros(len(vocabulary) + 1), bias, np.zeros((2, 2)))
        feature_ids = model._slots(features) % len(model.weights)
        successors = np.setdiff1d(np.arange(len(tags)), tokens.offsets)
        observed_pairs = np.bincount(
            2 * tags[successors - 1] + tags[successors], minlength=4
        ).reshape(2, 2)
        optimizer = Adam([model.weights, model.bias, model.transitions])
        for step in range(steps if tags.any() else 0):
            odds, forward, backward = model._forward_backward(
                feature_ids, tokens.offsets
            )
            errors = compute_marginals(odds, forward, backward) - tags
            weight_gradients = sum(
                np.bincount(row, errors, len(model.weights)) for row in feature_ids
            )
            weight_gradients[-1] = 0
            expected_pairs = model._expected_pairs(
                (odds * forward)[successors - 1], (odds * backward)[successors]
            )
            gradients = (
                weight_gradients + _REGULARIZATION * model.weights,
                errors.sum(keepdims=True),
                expected_pairs - observed_pairs + model.transitions,
            )
            optimizer.step(gradients, 0.3 * (1 - step / steps))
        return model

    def tag(self, tokens: Tokens) -> np.ndarray:
        """Return each token's probability of being toxic, given its whole sequence."""
        return compute_marginals(
            *self._forward_backward(self._slots(tokens.features()), tokens.offsets)
        )

    def _slots(self, features: np.ndarray) -> np.ndarray:
        return self.known.get_indexer(features.ravel()).reshape(features.shape)

    def _forward_backward(
        self, feature_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        scores = self.weights[feature_ids].sum(axis=0) + self.bias
        return forward_backward(scores, offsets, self.transitions)

    def _expected_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute expected tag pair counts from the odds on both sides of each transition."""
        factors = np.exp(self.transitions)
        left, right = (np.stack([np.ones(len(odds)), odds]) for odds in (left, right))
        return factors * ((left / (factors.T @ left * right).sum(axis=0)) @ right.T)
