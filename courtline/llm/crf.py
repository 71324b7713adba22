"""A linear-chain conditional random field in numpy: training and batched Viterbi decoding.

A token is described by one number per feature; each number has a weight for every
label, and each pair of neighbouring labels has a weight of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def padded(lengths: np.ndarray) -> np.ndarray:
    """Token numbers of consecutive sequences as rows of one table, -1 behind a sequence's end."""
    at = np.arange(lengths.max(initial=0))
    first = np.cumsum(lengths) - lengths
    return np.where(at < lengths[:, None], first[:, None] + at, -1)


def log_sum(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis=axis, keepdims=True)
    return np.log(np.exp(scores - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class LinearChain:
    weights: np.ndarray  # (feature numbers, labels)
    moves: np.ndarray  # (labels, labels): from, to

    @classmethod
    def train(cls, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, n_numbers: int, n_labels: int,
              rounds: int = 300, rate: float = 0.1, decay: float = 1e-3) -> LinearChain:
        """Maximise the sequences' likelihood with Adam; the gradient comes from the forward-backward sums."""
        table = padded(lengths)
        here = table >= 0
        sequences, steps = table.shape
        target = np.eye(n_labels)[labels]
        pairs = here[:, 1:]
        seen_moves = np.zeros((n_labels, n_labels))
        np.add.at(seen_moves, (labels[table[:, :-1][pairs]], labels[table[:, 1:][pairs]]), 1)
        values = [np.zeros((n_numbers, n_labels)), np.zeros((n_labels, n_labels))]
        means, squares = [[np.zeros_like(value) for value in values] for _ in range(2)]
        for number in range(1, rounds + 1):
            weights, moves = values
            scores = np.where(here[..., None], weights[features].sum(axis=1)[table], 0.0)
            forward, backward = np.zeros_like(scores), np.zeros_like(scores)
            forward[:, 0] = scores[:, 0]
            for t in range(1, steps):
                onward = log_sum(forward[:, t - 1, :, None] + moves, 1) + scores[:, t]
                forward[:, t] = np.where(here[:, t, None], onward, forward[:, t - 1])
            for t in range(steps - 2, -1, -1):
                onward = log_sum(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
                backward[:, t] = np.where(here[:, t + 1, None], onward, 0.0)
            total = log_sum(forward[:, -1], 1)
            chance = np.exp(forward + backward - total[:, None, None])[here]
            move_chance = np.exp(forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :]
                                 - total[:, None, None, None])[pairs].sum(axis=0)
            gradient = np.zeros_like(weights)
            for column in features.T:
                np.add.at(gradient, column, target - chance)
            for k, slope in enumerate((gradient - decay * weights * sequences,
                                       seen_moves - move_chance - decay * moves * sequences)):
                means[k] = 0.9 * means[k] + 0.1 * slope
                squares[k] = 0.99 * squares[k] + 0.01 * slope**2
                values[k] = values[k] + rate * (means[k] / (1 - 0.9**number)) / (
                    np.sqrt(squares[k] / (1 - 0.99**number)) + 1e-8)
        return cls(values[0].astype(np.float32), values[1].astype(np.float32))

    def decode(self, features: np.ndarray, lengths: np.ndarray, piece: int = 200) -> np.ndarray:
        """The best label of every token, found by Viterbi steps that all sequences take together.

        Sequences longer than ``piece`` are cut into pieces that are read side by side,
        once for each label that the token before may have; the best labels at the cuts
        follow from those scores, so the result is that of the uncut sequence.
        """
        n_labels = len(self.moves)
        scores = np.zeros((n_labels, len(features)), np.float32)
        for column in features.T:
            scores += self.weights.T[:, column]
        n_pieces = -(-lengths // piece)
        number = np.arange(n_pieces.sum()) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
        first = np.repeat(np.cumsum(lengths) - lengths, n_pieces) + number * piece
        length = np.minimum(np.repeat(lengths, n_pieces) - number * piece, piece)
        later = np.flatnonzero(number)
        opening, closing = scores[:, first], np.full(len(first), -1)
        if len(later):
            cut = np.flatnonzero(n_pieces > 1)
            head = np.cumsum(n_pieces)[cut] - n_pieces[cut]
            # Heads, then all later pieces once for each label before them.
            begins = [opening[:, head], *(move[:, None] + opening[:, later] for move in self.moves)]
            each = np.concatenate([head, np.tile(later, n_labels)])
            ends = self.forward(scores, first[each], length[each], np.concatenate(begins, axis=1))[0]
            total = ends[:, :len(head)].astype(float)
            entered = ends[:, len(head):].reshape(n_labels, n_labels, -1).swapaxes(0, 1)  # (label before, last, piece)
            place = np.zeros(len(first), int)
            place[later] = np.arange(len(later))
            came_from = np.zeros((n_labels, len(first)), int)
            for step in range(1, n_pieces.max()):
                open_now = np.flatnonzero(n_pieces[cut] > step)
                onward = total[:, None, open_now] + entered[:, :, place[head[open_now] + step]]
                came_from[:, head[open_now] + step] = onward.argmax(axis=0)
                total[:, open_now] = onward.max(axis=0) - onward.max(axis=(0, 1))
            last = total.argmax(axis=0)
            for step in range(n_pieces.max() - 1, -1, -1):
                open_now = np.flatnonzero(n_pieces[cut] > step)
                closing[head[open_now] + step] = last[open_now]
                last[open_now] = came_from[last[open_now], head[open_now] + step]
            before = closing[later - 1]
            opening[:, later] += self.moves[before].T
        best, came_from = self.forward(scores, first, length, opening)
        last = np.where(closing < 0, best.argmax(axis=0), closing)
        labels = np.zeros(len(features), np.int8)
        order = np.argsort(-length, kind="stable")
        first, length, last = first[order], length[order], last[order]
        for t in range(length.max(initial=0) - 1, -1, -1):
            n_open = np.searchsorted(-length, -t, side="left")
            token, now = first[:n_open] + t, last[:n_open]
            labels[token] = now
            last[:n_open] = came_from[now, token]
        return labels

    def forward(self, scores: np.ndarray, first: np.ndarray, length: np.ndarray,
                opening: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best score of each last label (labels, sequences), and of each token the label before it.

        ``opening`` holds the scores of each sequence's first token.
        """
        n_labels = len(self.moves)
        order = np.argsort(-length, kind="stable")
        first, length, best = first[order], length[order], opening[:, order]
        came_from = np.zeros(scores.shape, np.int8)
        for t in range(1, length.max(initial=0)):
            n_open = np.searchsorted(-length, -t, side="left")
            token = first[:n_open] + t
            before = best[:, :n_open].copy()
            top, source = before[0] + self.moves[0][:, None], np.zeros((n_labels, n_open), np.int8)
            for label in range(1, n_labels):
                other = before[label] + self.moves[label][:, None]
                np.copyto(source, label, where=other > top)
                np.maximum(top, other, out=top)
            came_from[:, token] = source
            best[:, :n_open] = top + scores[:, token]
        ends = np.empty_like(best)
        ends[:, order] = best
        return ends, came_from
