"""A character-level bidirectional LSTM with conditional random field transitions, in numpy."""

from __future__ import annotations

import numpy as np

from trialrecon.llm.crf import forward_backward

HIDDEN = 12
STEPS, BATCH, RATE = 200, 48, 0.02


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Tagger:
    """Labels for every character of windows of equal length; characters and labels are small integers."""

    def __init__(self, characters: int, labels: int, seed: int = 0) -> None:
        draw = np.random.default_rng(seed)

        def new(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) * 0.2).astype(np.float32)

        self.inputs = new(2, characters, 4 * HIDDEN)
        self.inputs[:, :, :HIDDEN] += 0.5
        self.state = new(2, HIDDEN, 4 * HIDDEN)
        self.output = new(2 * HIDDEN, labels)
        self.bias = np.zeros(labels, np.float32)
        self.transitions = np.zeros((labels, labels), np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.output, self.bias, self.transitions]

    def _run(self, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Both directions' states at each character, the backward one turned round."""
        size, places = windows.shape
        both = np.stack([windows, windows[:, ::-1]])
        hidden = cell = np.zeros((2, size, HIDDEN), np.float32)
        states = np.empty((places, 2, size, HIDDEN), np.float32)
        way = np.arange(2)[:, None]
        for t in range(places):
            gates = self.inputs[way, both[:, :, t]] + hidden @ self.state
            open_, new = _sigmoid(gates[..., : 3 * HIDDEN]), np.tanh(gates[..., 3 * HIDDEN :])
            before, old = hidden, cell
            cell = open_[..., :HIDDEN] * cell + open_[..., HIDDEN : 2 * HIDDEN] * new
            squashed = np.tanh(cell)
            hidden = states[t] = open_[..., 2 * HIDDEN :] * squashed
            if keep is not None:
                keep.append((open_, new, before, old, squashed))
        return np.concatenate([states[:, 0], states[::-1, 1]], axis=2).transpose(1, 0, 2)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Each label's probability at each character of each window."""
        scores = self._run(windows) @ self.output + self.bias
        return forward_backward(scores, self.transitions, np.full(len(windows), windows.shape[1]))[0]

    def _slopes(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the labels' log probability."""
        size, places = windows.shape
        steps: list = []
        states = self._run(windows, steps)
        p, expected = forward_backward(states @ self.output + self.bias, self.transitions, np.full(size, places))
        slope = -p
        np.put_along_axis(slope, labels[:, :, None], 1 + np.take_along_axis(slope, labels[:, :, None], 2), 2)
        moves = -expected
        np.add.at(moves, (labels[:, :-1], labels[:, 1:]), 1)
        inner = (slope @ self.output.T).transpose(1, 0, 2)
        inner = np.stack([inner[:, :, :HIDDEN], inner[::-1, :, HIDDEN:]], 1)
        both = np.stack([windows, windows[:, ::-1]])
        inputs, state = np.zeros_like(self.inputs), np.zeros_like(self.state)
        hidden = cell = np.zeros((2, size, HIDDEN), np.float32)
        for t in range(places - 1, -1, -1):
            open_, new, before, old, squashed = steps[t]
            forget, write, show = np.split(open_, 3, axis=2)
            hidden = hidden + inner[t]
            cell = cell + hidden * show * (1 - squashed**2)
            gates = np.concatenate([cell * old, cell * new, hidden * squashed], 2) * open_ * (1 - open_)
            gates = np.concatenate([gates, cell * write * (1 - new**2)], 2)
            for way in range(2):
                np.add.at(inputs[way], both[way, :, t], gates[way])
            state += before.transpose(0, 2, 1) @ gates
            hidden, cell = gates @ self.state.transpose(0, 2, 1), cell * forget
        flat = states.reshape(-1, 2 * HIDDEN)
        return [inputs, state, flat.T @ slope.reshape(-1, slope.shape[2]), slope.sum((0, 1)), moves]

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 0) -> None:
        """Learn from windows with a label for each character, in steps of Adam."""
        draw = np.random.default_rng(seed)
        first, second = ([np.zeros_like(x) for x in self.parameters()] for _ in range(2))
        for step in range(1, STEPS + 1):
            some = draw.integers(0, len(windows), BATCH)
            for x, g, m, v in zip(self.parameters(), self._slopes(windows[some], labels[some]), first, second, strict=True):
                g = (g / BATCH).astype(np.float32)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                x += RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
