"""A bidirectional GRU (Cho et al., 2014) that classifies every byte.

Texts are split into consecutive windows and processed in batches. Each window starts from a zero
hidden state in both training and inference, so memory use is independent of text length. Symbol
arrays have shape (position, window).
"""

from dataclasses import dataclass

import numpy as np

from curbcount.llm.support.batches import expand_run_lengths
from curbcount.llm.support.learning import Adam, sigmoid

WINDOW_BYTES = 64
PADDING_ID = 256
_WINDOWS_PER_BATCH = 2048

# Lowercase A-Z and keep all other bytes, so that ASCII case doesn't affect the prediction.
_BYTE_TO_SYMBOL = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.intp)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a window of symbols from each start offset, padded past the end of the text."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, _BYTE_TO_SYMBOL[data.take(positions, mode="clip")], PADDING_ID
    )


@dataclass(frozen=True)
class ByteNetwork:
    """GRU weights. The leading axes are direction and gate (reset, update, candidate)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, num_classes: int, units: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        """Initialise random weights, biasing the update gates towards the previous state."""
        shapes = (
            (2, 3, PADDING_ID + 1, units),
            (2, 3, units, units),
            (2, num_classes, units),
        )
        inputs, recurrent, outputs = (
            rng.normal(0, 0.1, s).astype(np.float32) for s in shapes
        )
        inputs[:, 1] += 2
        return cls(inputs, recurrent, outputs, np.zeros((num_classes, 1), np.float32))

    def weights(self) -> list[np.ndarray]:
        """Return the weight arrays in the same order as ``gradients``."""
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def label(self, symbols: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (class, position, window), with zeros for padding."""
        return self._probabilities(
            symbols, [self._run(direction, symbols) for direction in (0, 1)]
        )

    def pool(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean-pool the class probabilities over all bytes of each text."""
        lengths = np.diff(offsets)
        text_indices, window_indices = expand_run_lengths(-(-lengths // WINDOW_BYTES))
        totals = np.zeros((len(lengths), len(self.bias)))
        for start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            text_idx, window_idx = (
                indices[start : start + _WINDOWS_PER_BATCH]
                for indices in (text_indices, window_indices)
            )
            symbols = extract_windows(
                data,
                offsets[text_idx] + window_idx * WINDOW_BYTES,
                offsets[text_idx + 1],
            )
            np.add.at(totals, text_idx, self.label(symbols).sum(axis=1).T)
        return totals / np.maximum(lengths, 1)[:, None]

    def gradients(self, symbols: np.ndarray, class_ids: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean per-byte cross-entropy, given one class per window."""
        tapes: list[list] = [[], []]
        states = [
            self._run(direction, symbols, tapes[direction]) for direction in (0, 1)
        ]
        valid_mask = symbols != PADDING_ID
        grad_logits = self._probabilities(symbols, states)
        grad_logits[class_ids, :, np.arange(len(class_ids))] -= valid_mask.T
        grad_logits = grad_logits.reshape(len(grad_logits), -1) / max(
            int(valid_mask.sum()), 1
        )
        grad_states = [
            (grad_logits.T @ self.outputs[direction]).reshape(states[direction].shape)
            for direction in (0, 1)
        ]
        grad_inputs, grad_recurrent = zip(
            *(
                self._through_time(
                    direction, symbols, tapes[direction], grad_states[direction]
                )
                for direction in (0, 1)
            )
        )
        grad_outputs = [
            grad_logits @ hidden.reshape(symbols.size, -1) for hidden in states
        ]
        return [
            *map(np.stack, (grad_inputs, grad_recurrent, grad_outputs)),
            grad_logits.sum(axis=1, keepdims=True),
        ]

    def _run(
        self, direction: int, symbols: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return the hidden state after each position, running forwards (0) or backwards (1)."""
        states = np.empty((*symbols.shape, self.inputs.shape[-1]), self.inputs.dtype)
        state = np.zeros_like(states[0])
        for t in range(len(symbols))[:: -1 if direction else 1]:
            input_proj = self.inputs[direction].take(symbols[t], axis=1)
            hidden_proj = state @ self.recurrent[direction]
            reset, update = sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = (
                2 * sigmoid(input_proj[2] + reset * hidden_proj[2]) - 1
            )  # tanh(sum / 2)
            if tape is not None:
                tape.append((t, state, reset, update, candidate, hidden_proj[2]))
            state = np.add(candidate, update * (state - candidate), out=states[t])
        return states

    def _probabilities(
        self, symbols: np.ndarray, states: list[np.ndarray]
    ) -> np.ndarray:
        forward_states, backward_states = (
            hidden.reshape(symbols.size, -1).T for hidden in states
        )
        logits = (
            self.outputs[0] @ forward_states
            + self.outputs[1] @ backward_states
            + self.bias
        )
        probs = np.exp(logits - logits.max(axis=0))
        probs *= (symbols != PADDING_ID).ravel() / probs.sum(axis=0)
        return probs.reshape(-1, *symbols.shape)

    def _through_time(
        self, direction: int, symbols: np.ndarray, tape: list, grad_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate the hidden state gradients through time for one direction."""
        grad_input_proj = np.empty((3, *grad_states.shape), grad_states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent[direction])
        recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1)
        grad_next = 0
        for t, prev_state, reset, update, candidate, hidden_proj in reversed(tape):
            grad_total = grad_states[t] + grad_next
            grad_candidate = grad_total * (1 - update) * (1 - candidate * candidate) / 2
            grad_input_proj[0, t] = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_input_proj[1, t] = (
                grad_total * (prev_state - candidate) * update * (1 - update)
            )
            grad_input_proj[2, t] = grad_candidate
            grad_hidden_proj = grad_input_proj[:, t].copy()
            grad_hidden_proj[2] *= reset
            grad_recurrent += prev_state.T @ grad_hidden_proj
            grad_next = grad_total * update + (
                grad_hidden_proj @ recurrent_transposed
            ).sum(axis=0)
        one_hot = np.eye(PADDING_ID + 1, dtype=grad_states.dtype)[symbols.ravel()]
        return one_hot.T @ grad_input_proj.reshape(3, symbols.size, -1), grad_recurrent


def train_network(
    data: np.ndarray, offsets: np.ndarray, class_ids: np.ndarray, units: int, steps: int
) -> ByteNetwork:
    """Fit a network to random windows of non-empty texts, using class-balanced sampling."""
    rng = np.random.default_rng(0)
    class_counts = np.bincount(class_ids)
    network = ByteNetwork.random(len(class_counts), units, rng)
    optimiser = Adam(network.weights())
    sample_probs = 1 / class_counts[class_ids] / len(class_counts)
    for step in range(steps):
        text_idx = rng.choice(len(class_ids), 128, p=sample_probs)
        starts = rng.integers(offsets[text_idx], offsets[text_idx + 1])
        symbols = extract_windows(data, starts, offsets[text_idx + 1])
        optimiser.step(
            network.gradients(symbols, class_ids[text_idx]), 0.06 * (1 - step / steps)
        )
    return network
