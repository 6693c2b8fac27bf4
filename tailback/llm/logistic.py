"""Logistic regression for fitting the classifiers on samples of bounded size."""

from collections import deque

import numpy as np

MAX_ITERATIONS = 100
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-4


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights minimising mean logistic loss plus ``penalty`` times half their squared L2 norm.

    Targets lie between 0 and 1. Given a matrix of targets, each column gets its own weights.
    """

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (features @ weights.astype(features.dtype)).astype(float)
        loss = (np.logaddexp(0, logits) - targets * logits).sum() / len(features)
        errors = ((sigmoid(logits) - targets) / len(features)).astype(features.dtype)
        gradient = (errors.T @ features).T + penalty * weights
        return loss + penalty * np.vdot(weights, weights) / 2, gradient

    weights = np.zeros(features.shape[1:] + targets.shape[1:])
    loss, gradient = compute_loss_and_gradient(weights)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    step = -gradient
    for _ in range(MAX_ITERATIONS):
        if -np.vdot(step, gradient) <= (TOLERANCE * loss if history else 0):
            break
        new_loss, new_gradient = compute_loss_and_gradient(weights + step)
        if new_loss >= loss:
            step = step / 2
            continue
        history.append((step, new_gradient - gradient))
        weights, loss, gradient = weights + step, new_loss, new_gradient
        step = -_lbfgs_direction(gradient, history)
    return weights
