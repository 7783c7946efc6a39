"""A character-level tagger: two LSTMs, one for each direction, under a linear-chain CRF.

Written in numpy for short windows of text, many at a time. Characters come
as small class numbers, tags go out as numbers; 0 is 'no span'.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class Tagger:
    """Weights by name; ``embed`` (classes x 4H) holds each character's share of the gates."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def new(classes: int, tags: int, hidden: int, rng: np.random.Generator) -> Tagger:
        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.15).astype(np.float32)

        return Tagger({
            "embed_f": draw(classes, 4 * hidden), "embed_b": draw(classes, 4 * hidden),
            "loop_f": draw(hidden, 4 * hidden), "loop_b": draw(hidden, 4 * hidden),
            "out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "steps": np.zeros((tags, tags), np.float32),
        })

    def _read(self, chars: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states (time, window, H) of one direction, with what learning needs."""
        embed, loop = self.weights[f"embed_{way}"], self.weights[f"loop_{way}"]
        size = len(loop)
        h = c = np.zeros((len(chars), size), np.float32)
        states, kept = [], []
        for column in chars.T if way == "f" else chars.T[::-1]:
            gates = embed[column] + h @ loop
            i, f, o = (_sigmoid(gates[:, k * size : (k + 1) * size] + (k == 1)) for k in range(3))
            g = np.tanh(gates[:, 3 * size :])
            before, c = (h, c), f * c + i * g
            h = o * np.tanh(c)
            states.append(h)
            kept.append((column, before, i, f, o, g, c))
        return np.stack(states if way == "f" else states[::-1]), kept

    def scores(self, chars: np.ndarray) -> np.ndarray:
        """Score of each tag, (time, window, tag)."""
        both = np.concatenate([self._read(chars, "f")[0], self._read(chars, "b")[0]], axis=2)
        return both @ self.weights["out"] + self.weights["bias"]

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window (window, time)."""
        scores, steps = self.scores(chars), self.weights["steps"]
        best, back = scores[0], []
        for now in scores[1:]:
            ways = best[:, :, None] + steps
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + now
        tags = [best.argmax(axis=1)]
        for came_from in back[::-1]:
            tags.append(came_from[np.arange(len(chars)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, chars: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of a batch, and its slope for each weight."""
        forward, kept_f = self._read(chars, "f")
        backward, kept_b = self._read(chars, "b")
        both = np.concatenate([forward, backward], axis=2)
        scores, steps = both @ self.weights["out"] + self.weights["bias"], self.weights["steps"]
        n, length = chars.shape
        alpha, beta = [scores[0]], [np.zeros_like(scores[0])]
        for now in scores[1:]:
            alpha.append(_logsumexp(alpha[-1][:, :, None] + steps, 1) + now)
        for now in scores[:0:-1]:
            beta.append(_logsumexp(steps[None] + (now + beta[-1])[:, None, :], 2))
        alpha, beta = np.stack(alpha), np.stack(beta[::-1])
        total = _logsumexp(alpha[-1], 1)
        slope = np.exp(alpha + beta - total[:, None])
        pairs = np.exp(alpha[:-1, :, :, None] + steps + (scores[1:] + beta[1:])[:, :, None, :] - total[:, None, None])
        grads = {"steps": pairs.sum(axis=(0, 1))}
        np.subtract.at(grads["steps"], (tags[:, :-1], tags[:, 1:]), 1)
        row, time = np.arange(n)[:, None], np.arange(length)
        truth = scores[time, row, tags].sum(axis=1) + steps[tags[:, :-1], tags[:, 1:]].sum(axis=1)
        slope[time, row, tags] -= 1
        grads["out"] = np.tensordot(both, slope, ((0, 1), (0, 1)))
        grads["bias"] = slope.sum(axis=(0, 1))
        down = slope @ self.weights["out"].T
        size = down.shape[2] // 2
        self._unroll(grads, "f", kept_f, down[:, :, :size])
        self._unroll(grads, "b", kept_b, down[::-1, :, size:])
        return float((total - truth).mean()), {k: g / n for k, g in grads.items()}

    def _unroll(self, grads: dict[str, np.ndarray], way: str, kept: list, down: np.ndarray) -> None:
        loop = self.weights[f"loop_{way}"]
        embed_grad, loop_grad = np.zeros_like(self.weights[f"embed_{way}"]), np.zeros_like(loop)
        dh = dc = 0
        for (column, (h0, c0), i, f, o, g, c), own in zip(kept[::-1], down[::-1], strict=True):
            dh = dh + own
            tanh_c = np.tanh(c)
            dc = dc + dh * o * (1 - tanh_c**2)
            gates = np.concatenate(
                [dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g**2)], axis=1
            )
            np.add.at(embed_grad, column, gates)
            loop_grad += h0.T @ gates
            dh, dc = gates @ loop.T, dc * f
        grads[f"embed_{way}"], grads[f"loop_{way}"] = embed_grad, loop_grad

    def learn(self, chars: np.ndarray, tags: np.ndarray, steps: int, batch: int, rng: np.random.Generator, rate: float = 0.02) -> float:
        """Adam on random batches; returns the mean loss of the last ones."""
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        losses = []
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(chars), batch)
            loss, grads = self.gradients(chars[rows], tags[rows])
            losses.append(loss)
            for k, g in grads.items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                size = rate * (1 - step / (steps + 1)) / (1 - 0.9**step)
                self.weights[k] = (self.weights[k] - size * mean[k] / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return float(np.mean(losses[-20:])) if losses else 0.0
