"""A bidirectional GRU (Cho et al., 2014) for per-byte classification, and its training loop.

Byte windows are passed as a matrix with one row per time step and one column per window, padded with PAD_ID.
"""

from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

PAD_ID = 256
_RESET, _UPDATE, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))
_BETAS, _EPSILON = (0.9, 0.99), 1e-8


class _GruStep(NamedTuple):
    before: np.ndarray
    # The reset gate, the update gate and the candidate state.
    gates: np.ndarray
    # The previous hidden state's contribution to the candidate, before the reset gate is applied.
    recalled: np.ndarray
    after: np.ndarray


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ByteTagger:
    """GRU parameters: input and recurrent weights indexed by direction and gate, plus the output weights and bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> Self:
        shapes = (
            (2, 3, PAD_ID + 1, hidden_size),
            (2, 3, hidden_size, hidden_size),
            (2, num_classes, hidden_size),
        )
        inputs, recurrent, outputs = (
            rng.normal(0, hidden_size**-0.5, shape).astype(np.float32)
            for shape in shapes
        )
        # Padding forces the update gate to zero, so it leaves the hidden state unchanged and receives no gradient.
        inputs[:, _UPDATE, PAD_ID] = -1e4
        return cls(inputs, recurrent, outputs, np.zeros((num_classes, 1), np.float32))

    def _steps(self, direction: int, windows: np.ndarray) -> Iterator[_GruStep]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((windows.shape[1], inputs.shape[-1]), inputs.dtype)
        for byte_ids in windows[_DIRECTIONS[direction]]:
            gates = inputs.take(byte_ids, axis=1)
            state_proj = state @ recurrent
            # (1 + tanh(x)) / 2 equals sigmoid(2x), and tanh is faster to compute.
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoid_gates += state_proj[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[_RESET] * state_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            next_state = candidate - state
            next_state *= gates[_UPDATE]
            next_state += state
            yield _GruStep(state, gates, state_proj[_CANDIDATE], next_state)
            state = next_state

    def _classify(self, passes: Iterable[Iterable[_GruStep]]) -> np.ndarray:
        logits = self.bias
        for steps, outputs, order in zip(passes, self.outputs, _DIRECTIONS):
            logits = (
                logits + np.array([outputs @ step.after.T for step in steps])[order]
            )
        return _softmax(logits)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by time step, class and window, with zeros at padded positions."""
        return (
            self._classify(self._steps(direction, windows) for direction in (0, 1))
            * (windows != PAD_ID)[:, None]
        )

    def _through_time(
        self,
        direction: int,
        steps: list[_GruStep],
        byte_ids: np.ndarray,
        grad_logits: np.ndarray,
    ) -> tuple:
        """Backpropagate through time to get one direction's input, recurrent and output weight gradients.

        All arguments must be in that direction's time order.
        """
        prev_states, gates, candidate_proj, next_states = (
            np.stack(field, axis=-3) for field in zip(*steps)
        )
        reset, update, candidate = gates
        # Derivatives of the next state with respect to each gate's pre-activation and recurrent projection.
        d_candidate = update * (1 - candidate**2)
        d_reset = 2 * d_candidate * candidate_proj * reset * (1 - reset)
        d_update = 2 * (candidate - prev_states) * update * (1 - update)
        d_preactivation, d_state_proj = (
            np.array([d_reset, d_update, term])
            for term in (d_candidate, d_candidate * reset)
        )

        grad_state = grad_logits.mT @ self.outputs[direction]
        recurrent_transposed = self.recurrent[direction].mT.copy()
        for t in range(len(steps) - 1, 0, -1):
            grad_state[t - 1] += grad_state[t] * (1 - update[t]) + (
                (d_state_proj[:, t] * grad_state[t]) @ recurrent_transposed
            ).sum(axis=0)

        hidden_size = prev_states.shape[-1]
        flat_indices = (
            byte_ids.reshape(-1, 1).astype(np.intp) * hidden_size
            + np.arange(hidden_size)
        ).ravel()
        grad_inputs = [
            np.bincount(
                flat_indices, grad_gate.ravel(), (PAD_ID + 1) * hidden_size
            ).reshape(-1, hidden_size)
            for grad_gate in d_preactivation * grad_state
        ]
        grad_recurrent = (prev_states.mT @ (d_state_proj * grad_state)).sum(axis=1)
        return grad_inputs, grad_recurrent, (grad_logits @ next_states).sum(axis=0)

    def loss_and_gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean per-byte cross-entropy and each parameter's gradient. Every byte takes its window's label."""
        passes = [list(self._steps(direction, windows)) for direction in (0, 1)]
        # Holds the probabilities until it is converted in place to the gradient below.
        grad_logits, window_indices = self._classify(passes), np.arange(len(labels))
        loss_weights = ((windows != PAD_ID) / (windows != PAD_ID).sum()).astype(
            grad_logits.dtype
        )
        loss = -(
            loss_weights * np.log(grad_logits[:, labels, window_indices] + 1e-30)
        ).sum()
        grad_logits[:, labels, window_indices] -= 1
        grad_logits *= loss_weights[:, None]
        direction_grads = [
            self._through_time(i, passes[i], windows[order], grad_logits[order])
            for i, order in enumerate(_DIRECTIONS)
        ]
        return loss, [
            *map(np.array, zip(*direction_grads)),
            grad_logits.sum(axis=(0, 2))[:, None],
        ]

    def trained(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> Self:
        """Return a copy trained with Adam and gradient clipping, one step per learning rate and (windows, labels) batch."""
        model = deepcopy(self)
        moments = [np.zeros((2, *weights.shape)) for weights in vars(model).values()]
        for step, (learning_rate, batch) in enumerate(
            zip(learning_rates, batches), start=1
        ):
            _, gradients = model.loss_and_gradients(*batch)
            norm = max(np.sqrt(sum((gradient**2).sum() for gradient in gradients)), 1.0)
            for weights, (first_moment, second_moment), gradient in zip(
                vars(model).values(), moments, gradients
            ):
                first_moment += (1 - _BETAS[0]) * (gradient / norm - first_moment)
                second_moment += (1 - _BETAS[1]) * (
                    (gradient / norm) ** 2 - second_moment
                )
                denominator = (
                    np.sqrt(second_moment / (1 - _BETAS[1] ** step)) + _EPSILON
                )
                weights -= (
                    learning_rate * first_moment / (1 - _BETAS[0] ** step) / denominator
                )
        return model
