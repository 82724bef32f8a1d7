"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (time step, feature, sequence). The two directions are computed together along an extra axis.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from touchcredit.llm.arrays import sigmoid


class AttentiveGru(NamedTuple):
    """Network weights. Gate weights are stacked in the order update, reset, candidate."""

    from_input: np.ndarray
    from_state: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> AttentiveGru:
        shapes = (
            (2, 3 * hidden_size, input_size),
            (2, 3 * hidden_size, hidden_size),
            (2 * hidden_size,),
            (2 * hidden_size,),
            (1,),
        )
        return cls(*(rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes))

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return one logit per sequence, attending only to steps where `mask` is true. Each sequence needs at least one."""
        states = np.stack([state for state, *_ in self._run(_stack_directions(inputs))])
        return self._pool(_concat_directions(states), mask)[0]

    def gradients(
        self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray, noise: float
    ) -> tuple[AttentiveGru, np.ndarray]:
        """Return weight and input gradients of the mean log loss, assuming a 0 is mislabelled 1 with probability `noise`."""
        hidden_size = self.from_state.shape[2]
        bidir_inputs = _stack_directions(inputs)
        states, gates, candidates, candidate_state_projs = map(
            np.stack, zip(*self._run(bidir_inputs))
        )
        concat_states = _concat_directions(states)
        logits, attn_weights, step_logits = self._pool(concat_states, mask)

        probs = sigmoid(logits)
        posteriors = labels * probs / (noise + (1 - noise) * probs)
        d_logits = ((probs - posteriors) / len(labels)).astype(inputs.dtype)
        d_step_logits = attn_weights * d_logits
        d_attn_scores = d_step_logits * (step_logits - (logits - self.bias))
        d_concat_states = (
            self.output[:, None] * d_step_logits[:, None]
            + self.attention[:, None] * d_attn_scores[:, None]
        )
        d_states = np.stack(
            [d_concat_states[:, :hidden_size], d_concat_states[::-1, hidden_size:]],
            axis=1,
        )

        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        d_input_proj, d_state_proj = np.empty(
            (2, *states.shape[:2], 3 * hidden_size, states.shape[3]), states.dtype
        )
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(states))):
            d_state = d_state + d_states[step]
            update = gates[step, :, :hidden_size]
            reset = gates[step, :, hidden_size:]
            candidate = candidates[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_states[step] - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_state_projs[step] * reset * (1 - reset)
            d_input_proj[step] = np.concatenate(
                [d_update, d_reset, d_candidate], axis=1
            )
            d_state_proj[step] = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            d_state = d_state * update + self.from_state.mT @ d_state_proj[step]

        d_bidir_inputs = self.from_input.mT @ d_input_proj
        weight_grads = AttentiveGru(
            (d_input_proj @ bidir_inputs.mT).sum(axis=0),
            (d_state_proj @ prev_states.mT).sum(axis=0),
            np.einsum("thb,tb->h", concat_states, d_attn_scores),
            np.einsum("thb,tb->h", concat_states, d_step_logits),
            d_logits.sum(keepdims=True),
        )
        return weight_grads, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    def _run(self, bidir_inputs: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's new state, gates, candidate, and the candidate's projection of the previous state."""
        hidden_size = self.from_state.shape[2]
        state = np.zeros((2, hidden_size, bidir_inputs.shape[3]), bidir_inputs.dtype)
        for inputs in bidir_inputs:
            input_proj = self.from_input @ inputs
            state_proj = self.from_state @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            )
            candidate_state_proj = state_proj[:, 2 * hidden_size :]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :]
                + gates[:, hidden_size:] * candidate_state_proj
            )
            state = candidate + gates[:, :hidden_size] * (state - candidate)
            yield state, gates, candidate, candidate_state_proj

    def _pool(
        self, states: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply attention pooling and return the pooled logits, attention weights and per-step logits."""
        attn_scores = np.where(mask, self.attention @ states, -np.inf)
        step_logits = self.output @ states
        attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
        attn_weights /= attn_weights.sum(axis=0)
        return (
            (attn_weights * step_logits).sum(axis=0) + self.bias,
            attn_weights,
            step_logits,
        )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: AttentiveGru):
        self._moments = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._steps = 0

    def step(self, gradients: AttentiveGru, rate: float) -> None:
        self._steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= (
                rate
                * first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-6)
            )


def _stack_directions(inputs: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.stack([inputs, inputs[::-1]], axis=1))


def _concat_directions(states: np.ndarray) -> np.ndarray:
    return np.concatenate([states[:, 0], states[::-1, 1]], axis=1)
