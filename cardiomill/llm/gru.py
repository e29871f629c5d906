"""A bidirectional GRU (Cho et al. 2014) that classifies every byte in a batch of windows.

Windows are the columns of a matrix of byte values, right-padded with `PAD_ID`. Gates use `(1 + tanh) / 2`, the form of
the sigmoid that NumPy computes fastest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PAD_ID = 256
VOCAB_SIZE = PAD_ID + 1
UPDATE, RESET, CANDIDATE = range(3)
# Saturates the update gate at exactly 0, so padding leaves the hidden state unchanged.
CLOSED_GATE_LOGIT = -100.0


@dataclass(frozen=True, eq=False)
class BiGru:
    """The weights of a bidirectional GRU with a softmax output layer.

    `inputs[gate, direction, symbol]` holds the input weights, including biases, and `recurrent[gate, direction]` the
    recurrent weights. `outputs[direction]` and `bias` project the two hidden states at each byte to label logits.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, units: int, num_labels: int, rng: np.random.Generator) -> BiGru:
        inputs = rng.normal(0, 0.4, (3, 2, VOCAB_SIZE, units))
        # Bias the update gates so initial memory timescales range from two bytes to a few dozen.
        inputs[UPDATE] += np.linspace(0, -1.7, units)
        inputs[UPDATE, :, PAD_ID] = CLOSED_GATE_LOGIT
        recurrent = rng.normal(0, 0.3 / units**0.5, (3, 2, units, units))
        outputs = rng.normal(0, 0.3 / units**0.5, (2, num_labels, units))
        return cls(
            *(
                param.astype(np.float32)
                for param in (inputs, recurrent, outputs, np.zeros(num_labels))
            )
        )

    @property
    def parameters(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in vars(self).values()])

    def with_parameters(self, flat_params: np.ndarray) -> BiGru:
        params = vars(self).values()
        chunks = np.split(flat_params, np.cumsum([param.size for param in params]))
        return BiGru(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, params))
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (label, position, window)."""
        return self._softmax(self._states(self._both_ways(windows)))

    def gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the mean per-byte log loss against window labels and its gradient, by backpropagation through time."""
        symbols = self._both_ways(windows)
        cache = []
        mask = windows != PAD_ID
        states = self._states(symbols, cache)
        probs = self._softmax(states)
        one_hot = (np.arange(len(probs))[:, None] == labels)[:, None]
        loss = -np.log((probs * one_hot).sum(axis=0)[mask] + 1e-30).mean()
        d_logits = (probs - one_hot) * mask / int(mask.sum())
        d_logits_by_dir = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
            2, len(d_logits), -1
        )
        d_outputs = d_logits_by_dir @ states.reshape(2, windows.size, -1)
        d_states_from_output = (d_logits_by_dir.mT @ self.outputs).reshape(states.shape)

        d_input_proj, d_hidden_proj = np.empty((2, 3, *states.shape), states.dtype)
        prev_states = np.concatenate(
            [np.zeros_like(states[:, :1]), states[:, :-1]], axis=1
        )
        d_state = np.zeros_like(states[:, 0])
        for t in reversed(range(len(windows))):
            (update, reset, candidate), hidden_proj = cache[t]
            d_state += d_states_from_output[:, t]
            d_candidate = d_state * update
            d_input_proj[CANDIDATE, :, t] = d_preactivation = d_candidate * (
                1 - candidate**2
            )
            d_hidden_proj[CANDIDATE, :, t] = d_gated = d_preactivation * reset
            d_hidden_proj[RESET, :, t] = d_gated * hidden_proj * 2 * (1 - reset)
            d_hidden_proj[UPDATE, :, t] = (
                d_candidate * (candidate - prev_states[:, t]) * 2 * (1 - update)
            )
            d_state += (d_hidden_proj[:, :, t] @ self.recurrent.mT).sum(
                axis=0
            ) - d_candidate
        d_input_proj[:CANDIDATE] = d_hidden_proj[:CANDIDATE]

        flat_shape = (3, 2, windows.size, -1)
        d_recurrent = prev_states.reshape(flat_shape[1:]).mT @ d_hidden_proj.reshape(
            flat_shape
        )
        d_inputs = np.zeros_like(self.inputs).reshape(3, -1)
        units = states.shape[-1]
        flat_indices = (
            symbols.swapaxes(0, 1)[..., None] * units + np.arange(units)
        ).ravel()
        for gate_grad, step_grads in zip(d_inputs, d_input_proj):
            np.add.at(gate_grad, flat_indices, step_grads.ravel())
        return (
            float(loss),
            BiGru(
                d_inputs, d_recurrent, d_outputs, d_logits.sum(axis=(1, 2))
            ).parameters,
        )

    @staticmethod
    def _both_ways(windows: np.ndarray) -> np.ndarray:
        """Return the row indices into `inputs` for both directions, with shape (step, direction, window)."""
        return np.stack([windows, windows[::-1] + VOCAB_SIZE], axis=1).astype(np.intp)

    def _states(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass and return hidden states with shape (direction, step, window, unit).

        If `cache` is given, append each step's activations to it for the backward pass.
        """
        units = self.inputs.shape[-1]
        inputs = self.inputs.reshape(3, -1, units)
        states = np.empty((2, len(symbols), symbols.shape[2], units), inputs.dtype)
        state = np.zeros_like(states[:, 0])
        for t, step_symbols in enumerate(symbols):
            activations = inputs.take(step_symbols, axis=1)
            hidden_proj = state @ self.recurrent
            gates = activations[:CANDIDATE]
            candidate = activations[CANDIDATE]
            gates += hidden_proj[:CANDIDATE]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[RESET] * hidden_proj[CANDIDATE]
            delta = np.tanh(candidate, out=candidate) - state
            delta *= gates[UPDATE]
            state = np.add(state, delta, out=states[:, t])
            if cache is not None:
                cache.append((activations, hidden_proj[CANDIDATE]))
        return states

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        _, num_steps, num_windows, units = states.shape
        forward, backward = (self.outputs @ states.reshape(2, -1, units).mT).reshape(
            2, -1, num_steps, num_windows
        )
        logits = forward + backward[:, ::-1] + self.bias[:, None, None]
        logits -= logits.max(axis=0)
        np.exp(logits, out=logits)
        return np.divide(logits, logits.sum(axis=0), out=logits)
