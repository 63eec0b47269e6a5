"""Forward and backward passes for a bidirectional GRU with attention pooling.

Both directions run in the same array operations. The batch is the last axis, so each gate is contiguous in memory.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MASK_VALUE = -1e9


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


class _StepActivations(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


@dataclass(frozen=True)
class AttentiveGru:
    """Maps windows of input vectors, shaped (step, window, feature), to one logit per window."""

    inward: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls,
        input_size: int,
        hidden_size: int,
        rng: np.random.Generator,
        dtype=np.float32,
    ) -> "AttentiveGru":
        """Create a randomly initialized network with ``hidden_size`` units per direction."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(dtype)

        gate_size = 3 * hidden_size
        bias = np.zeros((2, gate_size, 1), dtype)
        return cls(
            init_weights(2, gate_size, input_size),
            init_weights(2, gate_size, hidden_size),
            bias,
            init_weights(2 * hidden_size),
            init_weights(2 * hidden_size),
            np.zeros(1, dtype),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable arrays, in the same order as their gradients. Training updates them in place."""
        return list(vars(self).values())

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return one logit per window. Steps where ``mask`` is false get zero attention weight."""
        return self._pool(self._states(inputs), mask)[0]

    def gradients(
        self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss with respect to ``parameters`` and ``inputs``."""
        steps: list[_StepActivations] = []
        states = self._states(inputs, steps)
        logits, weights, step_logits = self._pool(states, mask)
        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(states.dtype)
        d_step_logits = weights * d_logits
        d_scores = d_step_logits * (step_logits - (logits - self.output_bias))
        d_states = (
            self.output[:, None] * d_step_logits[:, None]
            + self.attention[:, None] * d_scores[:, None]
        )
        d_forward, d_backward = np.split(d_states, 2, axis=1)

        d_state, d_input_proj, d_hidden_proj = 0, [], []
        for step, d_output in zip(
            steps[::-1], np.stack([d_forward[::-1], d_backward], axis=1), strict=True
        ):
            d_state = d_state + d_output
            d_candidate = d_state * (1 - step.update) * (1 - step.candidate**2)
            d_update = (
                d_state
                * (step.before - step.candidate)
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_input_proj.append(
                np.concatenate([d_update, d_reset, d_candidate], axis=1)
            )
            d_hidden_proj.append(
                np.concatenate([d_update, d_reset, d_candidate * step.reset], axis=1)
            )
            d_state = d_state * step.update + self.recurrent.mT @ d_hidden_proj[-1]
        d_input_proj = np.stack(d_input_proj[::-1])
        d_hidden_proj = np.stack(d_hidden_proj[::-1])

        d_inputs = d_input_proj.mT @ self.inward
        return [
            (d_input_proj @ np.stack([inputs, inputs[::-1]], axis=1)).sum(axis=0),
            (d_hidden_proj @ np.stack([step.before for step in steps]).mT).sum(axis=0),
            d_input_proj.sum(axis=(0, 3))[..., None],
            np.einsum("tb,thb->h", d_scores, states),
            np.einsum("tb,thb->h", d_step_logits, states),
            d_logits.sum(keepdims=True),
        ], d_inputs[:, 0] + d_inputs[::-1, 1]

    def _states(
        self, inputs: np.ndarray, steps: list[_StepActivations] | None = None
    ) -> np.ndarray:
        """Return bidirectional states, shaped (step, unit, window), caching activations in ``steps`` for backprop."""
        (seq_len, batch_size, _), hidden_size = inputs.shape, self.recurrent.shape[-1]
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
        for t in range(seq_len):
            input_proj = self.inward @ inputs[[t, -1 - t]].mT
            hidden_proj = self.recurrent @ state
            input_proj += self.gate_bias
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :]
                + reset * hidden_proj[:, 2 * hidden_size :]
            )
            if steps is not None:
                steps.append(
                    _StepActivations(
                        state,
                        update,
                        reset,
                        hidden_proj[:, 2 * hidden_size :],
                        candidate,
                    )
                )
            state = candidate + update * (state - candidate)
            states[t, :hidden_size], states[-1 - t, hidden_size:] = state
        return states

    def _pool(
        self, states: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return logits, attention weights and per-step logits. The output layer is linear, so it precedes pooling."""
        scores = np.where(mask, self.attention @ states, _MASK_VALUE)
        weights = np.exp(scores - scores.max(axis=0)) * mask
        weights /= np.maximum(weights.sum(axis=0), 1)
        step_logits = self.output @ states
        return (
            (weights * step_logits).sum(axis=0) + self.output_bias,
            weights,
            step_logits,
        )


class Adam:
    """Adam optimizer with the standard decay rates. Updates ``parameters`` in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], lr: float) -> None:
        """Apply one optimization step with learning rate ``lr``."""
        self._steps += 1
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._slots, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**self._steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**self._steps)) + 1e-8)
            )
