"""A character-level bidirectional LSTM with CRF transitions, trained and run in numpy."""

from __future__ import annotations

import numpy as np

SPECIAL = "@.-+() _%\n,:/="
CLASSES = len(SPECIAL) + 4  # and: padding, digit, ASCII letter, anything else


def char_classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = np.full(129, CLASSES - 1, np.int64)
    table[48:58] = 1
    table[65:91] = table[97:123] = 2
    for k, c in enumerate(SPECIAL):
        table[ord(c)] = 3 + k
    return table[np.minimum(points, 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class CharTagger:
    """Tags every character of equally long windows of character classes (0 pads)."""

    def __init__(self, tags: int, hidden: int = 12, seed: int = 4) -> None:
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"out": rng.normal(0, 0.3, (2 * hidden, tags)), "bias": np.zeros(tags), "step": np.zeros((tags, tags))}
        for way in ("forward", "backward"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.3, (CLASSES, 4 * hidden))
            self.weights[f"{way}_state"] = rng.normal(0, 0.3, (hidden, 4 * hidden))
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}

    def _run(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden state after each character, read in the direction's order, and what the gradient needs."""
        h = c = np.zeros((len(x), self.hidden), np.float32)
        out, kept, n = np.empty((*x.shape, self.hidden), np.float32), [], self.hidden
        order = range(x.shape[1]) if way == "forward" else range(x.shape[1] - 1, -1, -1)
        for t in order:
            z = self.weights[f"{way}_in"][x[:, t]] + h @ self.weights[f"{way}_state"]
            gates, new = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            before, held = (h, c), gates[:, n:2 * n] * c + gates[:, :n] * new
            c, top = held, np.tanh(held)
            h = gates[:, 2 * n:] * top
            out[:, t] = h
            kept.append((t, before, gates, new, top))
        return out, kept

    def scores(self, x: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(way, x)[0] for way in ("forward", "backward")], 2)
        return both @ self.weights["out"] + self.weights["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Best tag sequence of each window under scores and transitions."""
        scores = self.scores(x)
        best, came = scores[:, 0], []
        for t in range(1, x.shape[1]):
            options = best[:, :, None] + self.weights["step"]
            came.append(options.argmax(1))
            best = options.max(1) + scores[:, t]
        tags = np.empty(x.shape, np.int64)
        tags[:, -1] = best.argmax(1)
        for t in range(x.shape[1] - 2, -1, -1):
            tags[:, t] = came[t][np.arange(len(x)), tags[:, t + 1]]
        return tags

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags ``y`` and its gradient."""
        w, n, length = self.weights, self.hidden, x.shape[1]
        runs = {way: self._run(way, x) for way in ("forward", "backward")}
        both = np.concatenate([runs[way][0] for way in runs], 2)
        scores = both @ w["out"] + w["bias"]
        rows = np.arange(len(x))
        alpha = np.empty_like(scores)
        beta = np.zeros_like(scores)
        alpha[:, 0] = scores[:, 0]
        for t in range(1, length):
            alpha[:, t] = np.logaddexp.reduce(alpha[:, t - 1][:, :, None] + w["step"], 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            beta[:, t] = np.logaddexp.reduce(w["step"] + (scores[:, t + 1] + beta[:, t + 1])[:, None, :], 2)
        total = np.logaddexp.reduce(alpha[:, -1], 1)
        d = np.exp(alpha + beta - total[:, None, None])
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        gold = scores[rows, 0, y[:, 0]].astype(float)
        for t in range(1, length):
            pair = alpha[:, t - 1][:, :, None] + w["step"] + (scores[:, t] + beta[:, t])[:, None, :]
            grads["step"] += np.exp(pair - total[:, None, None]).sum(0)
            np.add.at(grads["step"], (y[:, t - 1], y[:, t]), -1)
            gold += scores[rows, t, y[:, t]] + w["step"][y[:, t - 1], y[:, t]]
        d[rows[:, None], np.arange(length), y] -= 1
        grads["out"] = np.einsum("bth,btk->hk", both, d)
        grads["bias"] = d.sum((0, 1))
        into = d @ w["out"].T
        for k, (way, (_, kept)) in enumerate(runs.items()):
            dh = dc = np.zeros((len(x), n), np.float32)
            for t, (h, c), gates, new, top in reversed(kept):
                dh = dh + into[:, t, k * n:(k + 1) * n]
                dc = dc + dh * gates[:, 2 * n:] * (1 - top**2)
                dz = np.concatenate([dc * new, dc * c, dh * top], 1) * gates * (1 - gates)
                dz = np.concatenate([dz, dc * gates[:, :n] * (1 - new**2)], 1)
                np.add.at(grads[f"{way}_in"], x[:, t], dz)
                grads[f"{way}_state"] += h.T @ dz
                dh, dc = dz @ w[f"{way}_state"].T, dc * gates[:, n:2 * n]
        return float((total - gold).mean()), {k: g / len(x) for k, g in grads.items()}

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 160, batch: int = 48, rate: float = 0.03) -> float:
        """Adam over random batches; returns the last loss."""
        rng = np.random.default_rng(5)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        loss = 0.0
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            loss, grads = self.gradients(x[rows], y[rows])
            for k, g in grads.items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step))
                                    / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return loss
