"""A linear-chain conditional random field over the lines of a text, with two labels.

It scores a line by its features and by the label of the line before.  The best labels of
all lines come from Viterbi decoding, and each line's probability from forward-backward.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CONTENT = 1


@dataclass(frozen=True)
class LineModel:
    """Scores of the two labels: per feature, for following each other, and for starting."""

    emit: np.ndarray  # features x 2
    move: np.ndarray  # 2 x 2, from x to
    start: np.ndarray  # 2

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most probable label of each line (Viterbi)."""
        scores = (features @ self.emit).tolist()
        (m00, m01), (m10, m11) = self.move.tolist()
        a, b = scores[0][0] + float(self.start[0]), scores[0][1] + float(self.start[1])
        back = []
        for s0, s1 in scores[1:]:
            from1 = (b + m10 > a + m00, b + m11 > a + m01)
            back.append(from1)
            a, b = max(a + m00, b + m10) + s0, max(a + m01, b + m11) + s1
        labels = [int(b > a)]
        for from1 in reversed(back):
            labels.append(int(from1[labels[-1]]))
        return np.array(labels[::-1])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """The probability of each line to be content, given all lines (forward-backward)."""
        scores = features @ self.emit
        scores[0] += self.start
        odds = np.exp(np.clip(scores[:, 1] - scores[:, 0], -30, 30)).tolist()
        (m00, m01), (m10, m11) = np.exp(self.move - self.move.max()).tolist()
        ahead, p = [], 1.0
        for o in reversed(odds):  # p: how much likelier the lines from here on are after content
            ahead.append(p)
            p = (m10 + m11 * o * p) / (m00 + m01 * o * p)
        found, share = [], None
        for o, p in zip(odds, reversed(ahead)):
            if share is not None:
                o *= ((1 - share) * m01 + share * m11) / ((1 - share) * m00 + share * m10)
            share = o / (1 + o)
            found.append(o * p / (1 + o * p))
        return np.array(found)


def _forward_backward(scores, valid, move, start):
    """Posteriors of labels and of neighbouring label pairs for padded sequences."""
    n, length, _ = scores.shape
    alpha, beta = np.zeros_like(scores), np.zeros_like(scores)
    alpha[:, 0] = start + scores[:, 0]
    for i in range(1, length):
        step = np.logaddexp(alpha[:, i - 1, :1] + move[0], alpha[:, i - 1, 1:] + move[1]) + scores[:, i]
        alpha[:, i] = np.where(valid[:, i, None], step, alpha[:, i - 1])
    for i in range(length - 2, -1, -1):
        ahead = scores[:, i + 1] + beta[:, i + 1]
        step = np.logaddexp(move[:, 0] + ahead[:, :1], move[:, 1] + ahead[:, 1:])
        beta[:, i] = np.where(valid[:, i + 1, None], step, 0.0)
    total = np.logaddexp(alpha[:, -1, 0], alpha[:, -1, 1])[:, None, None]
    single = np.exp(alpha + beta - total) * valid[..., None]
    pair = np.exp(
        alpha[:, :-1, :, None] + move + (scores[:, 1:] + beta[:, 1:])[:, :, None, :] - total[..., None]
    ) * valid[:, 1:, None, None]
    return single, pair


def fit_line_model(
    sequences: list[np.ndarray], labels: list[np.ndarray], rounds: int = 300, rate: float = 0.1, decay: float = 1e-3
) -> LineModel:
    """Maximum-likelihood weights by gradient steps (Adam).

    ``sequences`` hold one row of features per line, ``labels`` one label (0 or 1) per line."""
    n, length, width = len(sequences), max(map(len, sequences)), sequences[0].shape[1]
    x, valid, gold = np.zeros((n, length, width)), np.zeros((n, length), bool), np.zeros((n, length, 2))
    for i, (s, y) in enumerate(zip(sequences, labels)):
        x[i, : len(s)], valid[i, : len(s)], gold[i, : len(s)] = s, True, np.eye(2)[y]
    pair_gold = np.einsum("nia,nib->ab", gold[:, :-1], gold[:, 1:])
    cuts = [2 * width, 2 * width + 4]
    weights = np.zeros(2 * width + 6)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        emit, move, start = np.split(weights, cuts)
        emit, move = emit.reshape(width, 2), move.reshape(2, 2)
        single, pair = _forward_backward(x @ emit, valid, move, start)
        off = gold - single
        slope = np.concatenate(
            [
                np.tensordot(x, off, ((0, 1), (0, 1))).ravel(),
                (pair_gold - pair.sum((0, 1))).ravel(),
                off[:, 0].sum(0),
            ]
        ) / valid.sum() - decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights = weights + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    emit, move, start = np.split(weights, cuts)
    return LineModel(emit.reshape(width, 2), move.reshape(2, 2), start)


def mixed_texts(
    good: np.ndarray, poor: np.ndarray, run: int = 4, length: int = 40, seed: int = 1
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Training texts in which runs of good and poor lines take turns, and their labels.

    ``good`` and ``poor`` hold one row of features per line, in order of their texts.  Every
    line is used once; runs are ``run`` lines long on average and texts ``length`` at most."""
    rng = np.random.default_rng(seed)
    rows, marks = [], []
    at, lines, label = [0, 0], (poor, good), int(rng.integers(2))
    while at[0] < len(poor) or at[1] < len(good):
        if at[label] < len(lines[label]):
            taken = lines[label][at[label] : at[label] + int(rng.geometric(1 / run))]
            at[label] += len(taken)
            rows.append(taken)
            marks.append(np.full(len(taken), label))
        label = 1 - label
    x, y = np.concatenate(rows), np.concatenate(marks)
    ends = range(length, len(x), length)
    return np.split(x, ends), np.split(y, ends)
