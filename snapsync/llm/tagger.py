"""A character tagger in numpy: a bidirectional LSTM under a linear-chain CRF.

Characters are reduced to classes, so that the model learns the shape of a
text and not its words.  All arrays have the axes (window, position, ...).
Padding holds no state, so a window with padding reads like a shorter one.
"""

from __future__ import annotations

import numpy as np

SIGNS = "@.-_+%() \n\t/:\"'=,;#*|[]<>"
PADDING, DIGIT, LOWER, UPPER, LETTER, OTHER = range(6)
CLASSES = OTHER + 1 + len(SIGNS)


def character_classes(text: str) -> np.ndarray:
    """The class of every character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = np.full(129, OTHER, np.int64)
    table[ord("0") : ord("9") + 1], table[128] = DIGIT, LETTER
    table[ord("a") : ord("z") + 1], table[ord("A") : ord("Z") + 1] = LOWER, UPPER
    table[[ord(c) for c in SIGNS]] = np.arange(len(SIGNS)) + OTHER + 1
    return table[np.minimum(codes, 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Tags every character of windows of one length."""

    def __init__(self, tags: int, hidden: int = 20, seed: int = 3):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 0.2, shape)
        self.tags, self.hidden = tags, hidden
        self.p = {"emit": draw(2 * hidden, tags), "emit_bias": np.zeros(tags), "step": draw(tags, tags)}
        for way in ("right", "left"):
            self.p |= {f"{way}_in": draw(CLASSES, 4 * hidden), f"{way}_back": draw(hidden, 4 * hidden)}
            self.p[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)  # starts out remembering

    def _run(self, x: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states from left to right; ``keep`` collects what the gradients need."""
        n = self.hidden
        h = c = np.zeros((len(x), n), self.p["emit"].dtype)
        out, live = np.empty((*x.shape, n), h.dtype), (x != PADDING).astype(h.dtype)
        for t in range(x.shape[1]):
            z = self.p[f"{way}_in"][x[:, t]] + h @ self.p[f"{way}_back"] + self.p[f"{way}_bias"]
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            into, stay, show = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            before = (h, c)
            c = (stay * c + into * new) * live[:, t, None]
            bent = np.tanh(c)
            h = show * bent
            out[:, t] = h
            if keep is not None:
                keep.append((*before, into, stay, show, new, bent))
        return out

    def _run_back(self, x: np.ndarray, way: str, kept: list, d_out: np.ndarray, grads: dict) -> None:
        dh = dc = np.zeros((len(x), self.hidden), d_out.dtype)
        dz, live = np.empty((*x.shape, 4 * self.hidden), d_out.dtype), (x != PADDING).astype(d_out.dtype)
        for t in reversed(range(x.shape[1])):
            _, c, into, stay, show, new, bent = kept[t]
            dh = dh + d_out[:, t]
            dc = (dc + dh * show * (1 - bent**2)) * live[:, t, None]
            dz[:, t] = np.concatenate(
                [dc * new * into * (1 - into), dc * c * stay * (1 - stay), dh * bent * show * (1 - show), dc * into * (1 - new**2)], 1
            )
            dh, dc = dz[:, t] @ self.p[f"{way}_back"].T, dc * stay
        grads[f"{way}_in"] = np.tensordot(np.eye(CLASSES, dtype=dz.dtype)[x], dz, ((0, 1), (0, 1)))
        grads[f"{way}_back"] = np.tensordot(np.stack([k[0] for k in kept], 1), dz, ((0, 1), (0, 1)))
        grads[f"{way}_bias"] = dz.sum((0, 1))

    def emissions(self, x: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        right, left = keep or (None, None)
        states = np.concatenate([self._run(x, "right", right), self._run(x[:, ::-1], "left", left)[:, ::-1]], 2)
        return states @ self.p["emit"] + self.p["emit_bias"], states

    def loss(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Negative log likelihood of the tags per window, and its gradients."""
        kept: tuple[list, list] = ([], [])
        emit, states = self.emissions(x, kept)
        step, (count, length), rows = self.p["step"], x.shape, np.arange(len(x))
        ahead, behind = np.empty_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, length):
            ahead[:, t] = emit[:, t] + _log_sum(ahead[:, t - 1, :, None] + step, 1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(step + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        pairs = np.exp(
            ahead[:, :-1, :, None] + step + (emit[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]
        )
        gold = emit[rows[:, None], np.arange(length), y].sum(1) + step[y[:, :-1], y[:, 1:]].sum(1)

        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        d_emit = np.exp(ahead + behind - total[:, None, None])
        d_emit[rows[:, None], np.arange(length), y] -= 1
        grads["step"] = pairs.sum((0, 1))
        np.add.at(grads["step"], (y[:, :-1], y[:, 1:]), -1)
        grads["emit"], grads["emit_bias"] = np.tensordot(states, d_emit, ((0, 1), (0, 1))), d_emit.sum((0, 1))
        d_states = d_emit @ self.p["emit"].T
        self._run_back(x, "right", kept[0], d_states[:, :, : self.hidden], grads)
        self._run_back(x[:, ::-1], "left", kept[1], d_states[:, ::-1, self.hidden :], grads)
        return float((total - gold).mean()), {k: g / count for k, g in grads.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.03, seed: int = 3) -> None:
        """Train with Adam at a falling rate, going through the windows as often as the number of steps takes."""
        random, step = np.random.default_rng(seed), 0
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        while step < steps:
            order = random.permutation(len(x))
            for start in range(0, len(x) if len(x) < batch else len(x) - batch + 1, batch):
                if step == steps:
                    return
                chosen, step = order[start : start + batch], step + 1
                for k, g in self.loss(x[chosen], y[chosen])[1].items():
                    g = np.clip(g, -5, 5)
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.p[k] -= rate * (1 - (step - 1) / steps) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)

    def decode(self, emit: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The most likely tags (Viterbi) of runs of characters of any length; run i has scores ``emit[bounds[i]:bounds[i + 1]]``."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        starts, longest = bounds[order], int(lengths.max(initial=0))
        reach = np.searchsorted(-lengths[order], -np.arange(longest))  # how many runs have a character at each step
        best, come = emit[starts].astype(np.float64), np.zeros(emit.shape, np.int8)
        for t in range(1, longest):
            n = reach[t]
            scores = best[:n, :, None] + self.p["step"]
            come[starts[:n] + t] = scores.argmax(1)
            best[:n] = scores.max(1) + emit[starts[:n] + t]
        tags, tag = np.zeros(len(emit), np.int64), best.argmax(1)
        for t in reversed(range(longest)):
            at = starts[: reach[t]] + t
            tags[at] = tag[: len(at)]
            tag[: len(at)] = come[at, tag[: len(at)]]
        return tags
