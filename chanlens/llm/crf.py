"""A linear-chain conditional random field over short token runs.

Tags are 0 (outside), 1 (begin) and 2 (inside). In a long text nearly all tokens
are outside whatever their neighbours are. Only the runs between them are
decoded, which gives the same best path as decoding the whole text.
"""

from __future__ import annotations

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
#: Inside never follows outside.
FORBIDDEN = np.zeros((3, 3))
FORBIDDEN[OUTSIDE, INSIDE] = -1e4


class ChainField:
    """Weights per feature and tag, and per pair of neighbouring tags."""

    def __init__(self, features: int):
        self.emit = np.zeros((features, 3))
        self.move = np.zeros((3, 3))

    def fit(self, runs: list[tuple[np.ndarray, list[int]]], steps: int = 150, rate: float = 0.1, decay: float = 1e-3):
        """Raise the tags' conditional likelihood by gradient steps (Adam).

        Each run is a 0/1 matrix of tokens by features and its tags. Runs of
        one length are worked on together.
        """
        groups: dict[int, list] = {}
        for x, tags in runs:
            groups.setdefault(len(tags), []).append((x, tags))
        batches = [(np.stack([x for x, _ in g]).astype(float), np.array([t for _, t in g])) for g in groups.values()]
        mean = [np.zeros_like(self.emit), np.zeros_like(self.move)]
        square = [np.zeros_like(self.emit), np.zeros_like(self.move)]
        for step in range(1, steps + 1):
            slopes = [decay * len(runs) * self.emit, decay * len(runs) * self.move]
            for x, tags in batches:
                for total, part in zip(slopes, self._slope(x, tags)):
                    total += part
            for k, weights in enumerate((self.emit, self.move)):
                slope = slopes[k] / len(runs)
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                weights -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return self

    def _slope(self, x: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected minus observed counts, by the forward-backward recursion."""
        n, length, _ = x.shape
        move = self.move + FORBIDDEN
        score = x @ self.emit
        ahead, back = np.zeros((n, length, 3)), np.zeros((n, length, 3))
        ahead[:, 0] = score[:, 0] + move[OUTSIDE]
        for t in range(1, length):
            ahead[:, t] = score[:, t] + _sum_exp(ahead[:, t - 1, :, None] + move, axis=1)
        back[:, -1] = move[:, OUTSIDE]
        for t in range(length - 2, -1, -1):
            back[:, t] = _sum_exp(move + (score[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
        whole = _sum_exp(ahead[:, -1] + move[:, OUTSIDE], axis=1)
        chance = np.exp(ahead + back - whole[:, None, None])
        chance[np.arange(n)[:, None], np.arange(length), tags] -= 1
        emit = np.einsum("ntf,ntk->fk", x, chance)
        moved = np.zeros((3, 3))
        first, last = np.exp(score[:, 0] + move[OUTSIDE] + back[:, 0] - whole[:, None]), np.exp(
            ahead[:, -1] + move[:, OUTSIDE] - whole[:, None]
        )
        moved[OUTSIDE] += first.sum(0)
        moved[:, OUTSIDE] += last.sum(0)
        for t in range(1, length):
            pair = ahead[:, t - 1, :, None] + move + (score[:, t] + back[:, t])[:, None, :] - whole[:, None, None]
            moved += np.exp(pair).sum(0)
        around = np.pad(tags, ((0, 0), (1, 1)), constant_values=OUTSIDE)
        np.subtract.at(moved, (around[:, :-1].ravel(), around[:, 1:].ravel()), 1)
        return emit, moved

    def decode(self, x: np.ndarray) -> list[int]:
        """The best tags of one run (Viterbi)."""
        move = self.move + FORBIDDEN
        score = x @ self.emit
        best, came = score[0] + move[OUTSIDE], []
        for row in score[1:]:
            paths = best[:, None] + move
            came.append(paths.argmax(0))
            best = paths.max(0) + row
        tags = [int((best + move[:, OUTSIDE]).argmax())]
        for previous in reversed(came):
            tags.append(int(previous[tags[-1]]))
        return tags[::-1]

    def tag(self, x: np.ndarray) -> np.ndarray:
        """The best tags of a text of any length."""
        tags = np.zeros(len(x), dtype=int)
        open_ = np.concatenate(([False], ~self._surely_outside(x @ self.emit), [False]))
        edges = np.flatnonzero(open_[1:] != open_[:-1])
        for start, end in zip(edges[::2], edges[1::2]):
            tags[start:end] = self.decode(x[start:end])
        return tags

    def _surely_outside(self, score: np.ndarray) -> np.ndarray:
        """Tokens for which any path gains by taking all of their span as outside.

        What a span adds at most is a sum over its tokens, so running maxima of
        running sums give the best span around each token.
        """
        move = self.move
        enter = (move[:, BEGIN] - move[:, OUTSIDE]).max()
        stay = move[[BEGIN, INSIDE], INSIDE].max() - move[OUTSIDE, OUTSIDE]
        leave = max(move[t, n] - move[OUTSIDE, n] for t in (BEGIN, INSIDE) for n in (OUTSIDE, BEGIN))
        total = np.cumsum(score[:, INSIDE] - score[:, OUTSIDE] + stay)
        begun = np.maximum.accumulate(score[:, BEGIN] - score[:, OUTSIDE] - total)
        ended = np.maximum.accumulate(total[::-1])[::-1]
        return enter + begun + ended + leave < -1e-6


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))
