"""A small bidirectional LSTM in numpy that gives every step of a sequence a probability."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Pass:
    """What one direction computed, kept for its gradient."""

    gates: list[tuple[np.ndarray, ...]]
    cells: np.ndarray
    outputs: np.ndarray


@dataclass
class SequenceLabeller:
    """``values``: input, recurrent and bias weights of both directions, then output weights and bias."""

    values: list[np.ndarray]

    @classmethod
    def new(cls, n_inputs: int, n_hidden: int, rng: np.random.Generator) -> SequenceLabeller:
        # Inputs start without weight, so that one never seen in training has no effect.
        one = lambda: [np.zeros((n_inputs, 4 * n_hidden)),
                       rng.normal(0, n_hidden**-0.5, (n_hidden, 4 * n_hidden)), np.zeros(4 * n_hidden)]
        values = [*one(), *one(), rng.normal(0, 0.1, 2 * n_hidden), np.zeros(1)]
        return cls([value.astype(np.float32) for value in values])

    def run(self, inputs: np.ndarray, here: np.ndarray, weights: list[np.ndarray], steps: range) -> Pass:
        """One direction over (steps, sequences, inputs); states stay 0 outside a sequence."""
        by_input, by_state, bias = weights
        n_hidden = len(by_state)
        driven = inputs @ by_input + bias
        cells, outputs = (np.zeros((*here.shape, n_hidden), inputs.dtype) for _ in range(2))
        cell = output = np.zeros((here.shape[1], n_hidden), inputs.dtype)
        gates: list[tuple[np.ndarray, ...]] = [()] * len(here)
        for t in steps:
            drive = driven[t] + output @ by_state
            gate = squash(drive[:, :3 * n_hidden])
            enter, keep, show = gate[:, :n_hidden], gate[:, n_hidden:2 * n_hidden], gate[:, 2 * n_hidden:]
            new = np.tanh(drive[:, 3 * n_hidden:])
            gates[t] = enter, keep, show, new, cell, output
            cell = (keep * cell + enter * new) * here[t, :, None]
            output = show * np.tanh(cell)
            cells[t], outputs[t] = cell, output
        return Pass(gates, cells, outputs)

    def directions(self, inputs: np.ndarray, here: np.ndarray) -> list[Pass]:
        steps = range(len(here))
        return [self.run(inputs, here, self.values[:3], steps), self.run(inputs, here, self.values[3:6], steps[::-1])]

    def predict(self, inputs: np.ndarray, here: np.ndarray) -> np.ndarray:
        """Probability at every step (steps, sequences)."""
        both = np.concatenate([one.outputs for one in self.directions(inputs, here)], axis=2)
        return squash(both @ self.values[6] + self.values[7])

    def gradient(self, inputs: np.ndarray, here: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Of the mean log-likelihood with respect to ``values``, by backpropagation through time."""
        passes = self.directions(inputs, here)
        both = np.concatenate([one.outputs for one in passes], axis=2)
        error = (target - squash(both @ self.values[6] + self.values[7])) * here / here.sum()
        n_hidden = both.shape[2] // 2
        slopes = []
        for k, (one, steps) in enumerate(zip(passes, (range(len(here))[::-1], range(len(here))))):
            by_input, by_state, _ = self.values[3 * k:3 * k + 3]
            into = error[..., None] * self.values[6][k * n_hidden:(k + 1) * n_hidden]
            drives = np.zeros((*here.shape, 4 * n_hidden), np.float32)
            state_slope, to_output = np.zeros_like(by_state), np.zeros((here.shape[1], n_hidden), np.float32)
            to_cell = np.zeros_like(to_output)
            for t in steps:
                enter, keep, show, new, cell_before, output_before = one.gates[t]
                lit = np.tanh(one.cells[t])
                to_output = to_output + into[t]
                to_cell = (to_cell + to_output * show * (1 - lit**2)) * here[t, :, None]
                drives[t] = np.concatenate([
                    to_cell * new * enter * (1 - enter), to_cell * cell_before * keep * (1 - keep),
                    to_output * lit * show * (1 - show), to_cell * enter * (1 - new**2)], axis=1)
                state_slope += output_before.T @ drives[t]
                to_output, to_cell = drives[t] @ by_state.T, to_cell * keep
            flat = drives.reshape(-1, 4 * n_hidden)
            slopes += [inputs.reshape(len(flat), -1).T @ flat, state_slope, flat.sum(axis=0)]
        return [*slopes, (both * error[..., None]).sum(axis=(0, 1)), error.sum(keepdims=True)[0]]

    def train(self, batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rounds: int, rate: float = 0.02) -> None:
        """Adam over batches of (inputs, here, target), with steps that shrink towards the end."""
        means, squares = [[np.zeros_like(value) for value in self.values] for _ in range(2)]
        number = 0
        for _ in range(rounds):
            for batch in batches:
                number += 1
                for k, slope in enumerate(self.gradient(*batch)):
                    means[k] = 0.9 * means[k] + 0.1 * slope
                    squares[k] = 0.99 * squares[k] + 0.01 * slope**2
                    step = rate * (1 - (number - 1) / (rounds * len(batches)))
                    self.values[k] = self.values[k] + step * (means[k] / (1 - 0.9**number)) / (
                        np.sqrt(squares[k] / (1 - 0.99**number)) + 1e-8)
