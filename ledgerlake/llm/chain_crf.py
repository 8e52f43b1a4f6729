"""A linear-chain conditional random field (CRF) that labels lines as good or bad.

A line's unary potential is linear in its own features and those of the previous and next lines.
The pairwise potential rewards adjacent lines for having the same label, and is linear in their
absolute feature difference. A document's *good share* is the length-weighted mean of its lines'
marginals.

Labels exist only at document level, so the CRF is trained on the log loss of that share. The
gradient of a sum of marginals is the change in the expected features when the potentials are
perturbed towards that sum. It is estimated by finite differences, using two extra
forward-backward passes (Domke, NIPS 2010).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from ledgerlake.llm.line_features import LineBatch

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Beyond this log weight, label probabilities saturate in double precision.
_MAX_LOG_WEIGHT = 50
_PERTURBATION = 1e-4
# Probability that a document is mislabelled, which keeps the per-document loss finite.
_LABEL_NOISE = 0.01
_LBFGS_HISTORY_SIZE = 10


def forward_backward(
    unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's probability of being good, and of matching the previous line's label.

    A labelling has weight exp(sum of ``unary`` over good lines + sum of ``pairwise`` over lines
    that match the previous label). A zero pairwise potential marks a document boundary, and is
    required for the first line.
    """
    good, same = np.exp(np.clip([unary, pairwise], -_MAX_LOG_WEIGHT, _MAX_LOG_WEIGHT))
    # transitions[a, b, i] is the weight of label b for line i after label a; 0 is bad and 1 good.
    transitions = np.array([[same, good], [np.ones_like(good), same * good]])
    forward, backward = np.ones((2, 2, len(unary)))
    forward[:, 1:] = _prefix_products(transitions[..., :-1]).sum(axis=0)
    backward[:, :-1] = _prefix_products(transitions.swapaxes(0, 1)[..., :0:-1]).sum(
        axis=0
    )[:, ::-1]
    pair_marginals = _normalize(forward[:, None] * transitions * backward)
    return (
        pair_marginals[0, 1] + pair_marginals[1, 1],
        pair_marginals[0, 0] + pair_marginals[1, 1],
    )


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute cumulative matrix products, up to scale, with a prefix scan in O(log n) steps."""
    if matrices.shape[-1] < 2:
        return matrices
    even = matrices[..., ::2]
    odd = matrices[..., 1::2]
    result = matrices.copy()
    result[..., 1::2] = _prefix_products(
        _multiply_normalized(even[..., : odd.shape[-1]], odd)
    )
    result[..., 2::2] = _multiply_normalized(result[..., 1:-1:2], even[..., 1:])
    return result


def _multiply_normalized(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _normalize(left[:, :1] * right[:1] + left[:, 1:] * right[1:])


def _normalize(matrices: np.ndarray) -> np.ndarray:
    return matrices / matrices.sum(axis=(0, 1))


class Chain:
    """The CRF over the lines of a batch of documents.

    The weight matrix has a bias row and one row per feature. Its columns apply to the current
    line, the previous line, the next line, and the absolute difference from the previous line.
    """

    def __init__(self, lines: LineBatch) -> None:
        self.lines = lines
        self.text = lines.text
        self.shares = lines.shares
        self.inputs = np.column_stack([np.ones(len(self.text)), lines.features])
        self.follows = np.diff(self.text, prepend=-1) == 0
        self.contrast = np.abs(self.inputs - np.roll(self.inputs, 1, axis=0))
        self.contrast[:, 0] = 1
        self.contrast[~self.follows] = 0

    def potentials(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unary and pairwise potentials for :func:`forward_backward`."""
        as_current, as_previous, as_next = (self.inputs @ weights[:, :3]).T
        unary = as_current + self._from_previous(as_previous) + self._from_next(as_next)
        return unary, self.contrast @ weights[:, 3]

    def marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return each line's marginal probability of being good."""
        return forward_backward(*self.potentials(weights))[0]

    def good_shares(self, marginals: np.ndarray) -> np.ndarray:
        """Return the expected share of each document's length in good lines; 0 if it has none."""
        return np.minimum(self.lines.per_text(self.shares * marginals), 1.0)

    def loss(self, weights: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the log loss of the good shares against the document labels, and its gradient."""
        unary, pairwise = self.potentials(weights)
        shares = self.good_shares(forward_backward(unary, pairwise)[0])
        slope = np.where(labels, 1, -1) * (1 - 2 * _LABEL_NOISE)
        likelihood = 0.5 + slope * (shares - 0.5)
        delta = _PERTURBATION * self.shares * (-slope / likelihood)[self.text]
        plus, minus = (
            np.array(forward_backward(unary + d, pairwise)) for d in (delta, -delta)
        )
        grad_unary, grad_pairwise = (plus - minus) / (2 * _PERTURBATION)
        grad_context = np.array(
            [grad_unary, self._from_next(grad_unary), self._from_previous(grad_unary)]
        )
        gradient = np.vstack(
            [grad_context @ self.inputs, grad_pairwise @ self.contrast]
        ).T
        return -np.log(likelihood).sum(), gradient

    def _from_previous(self, values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * self.follows

    def _from_next(self, values: np.ndarray) -> np.ndarray:
        return np.roll(values * self.follows, -1)


def minimize(
    objective: Objective, x0: np.ndarray, l2_penalty: float, max_iter: int
) -> np.ndarray:
    """Minimise an objective plus ``l2_penalty`` times half the squared distance from ``x0``.

    Uses L-BFGS with a backtracking line search that halves the step until the Armijo condition holds.
    """

    def regularized_objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = objective(x)
        offset = x - x0
        return (
            value + l2_penalty * np.vdot(offset, offset) / 2,
            gradient + l2_penalty * offset,
        )

    x, history = x0, []
    value, gradient = regularized_objective(x)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history[-_LBFGS_HISTORY_SIZE:])
        while (expected_decrease := -np.vdot(gradient, step)) > 1e-7 * (1 + value):
            new_value, new_gradient = regularized_objective(x + step)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            step = step / 2
        else:
            break
        if np.vdot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x, value, gradient = x + step, new_value, new_gradient
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: list[tuple]) -> np.ndarray:
    if not history:
        return gradient / (1 + np.linalg.norm(gradient))
    result, alphas = gradient, []
    for step, grad_diff in reversed(history):
        alphas.insert(0, np.vdot(step, result) / np.vdot(step, grad_diff))
        result = result - alphas[0] * grad_diff
    result = result * np.vdot(*history[-1]) / np.vdot(history[-1][1], history[-1][1])
    for (step, grad_diff), alpha in zip(history, alphas):
        result = result + step * (
            alpha - np.vdot(grad_diff, result) / np.vdot(step, grad_diff)
        )
    return result
