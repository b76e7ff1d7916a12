"""A small gated recurrent network that predicts the next of a list of frequent words.

The output is factored: first a word's class, then the word within it.  Words
outside the list share one last class.  Training runs backwards through a fixed
number of steps at a time; the state is carried on from window to window, in
training and in scoring.
"""

from __future__ import annotations

import numpy as np

STATE = 24
#: Number of the end of a text.
END = 0
WINDOW, LANES = 32, 256


def _squash(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    """Along the first axis, so that one array operation covers all places at once."""
    x = x - x.max(axis=0)
    return x - np.log(np.exp(x).sum(axis=0))


class RecurrentModel:
    """``size`` classes of ``size`` words each; ``rest`` is the number of every word outside the list."""

    def __init__(self, size: int, seed: int = 0):
        self.size, self.rest = size, size * size
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.p = {
            "x": draw(self.rest + 1, 3 * STATE),
            "gates": draw(STATE, 2 * STATE),
            "new": draw(STATE, STATE),
            "classes": draw(STATE, size + 1),
            "class_bias": np.zeros(size + 1, np.float32),
            "words": draw(size, STATE, size),
            "word_bias": np.zeros((size, size), np.float32),
        }

    def step(self, before: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after reading the words ``before``."""
        x = self.p["x"].take(before, axis=0)
        gates = _squash(x[:, : 2 * STATE] + h @ self.p["gates"])
        z, r = gates[:, :STATE], gates[:, STATE:]
        n = np.tanh(x[:, 2 * STATE :] + (r * h) @ self.p["new"])
        return h + z * (n - h), z, r, n

    def _class_logs(self, h: np.ndarray) -> np.ndarray:
        """Log probability of each class (rows) after each state (columns)."""
        return _log_softmax(self.p["classes"].T @ h.T + self.p["class_bias"][:, None])

    def _word_logs(self, h: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Log probability of each word (rows) of a state's class; states are sorted by class, which ends at ``edges``."""
        logits = np.empty((self.size, len(h)), np.float32)
        for c, (a, b) in enumerate(zip(edges, edges[1:])):
            if b > a:
                logits[:, a:b] = self.p["words"][c].T @ h[a:b].T + self.p["word_bias"][c][:, None]
        return _log_softmax(logits)

    def log_probabilities(self, h: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Natural log probability of each word (of its class only, for ``rest``) after each state."""
        group = words // self.size
        found = self._class_logs(h)[group, np.arange(len(words))]
        order, edges = _by_class(group, self.size)
        found[order] += self._word_logs(h[order], edges)[words[order] % self.size, np.arange(len(order))]
        return found

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each whole text, given as word numbers with END last."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        total = np.zeros(len(texts))
        state = np.zeros((len(texts), STATE), np.float32)
        last = np.full(len(texts), END)
        for start in range(0, int(lengths[0]) if len(texts) else 0, WINDOW):
            live = int(np.searchsorted(-lengths, -start, side="left"))
            width = min(WINDOW, int(lengths[0]) - start)
            block = np.full((live, width + 1), -1)
            block[:, 0] = last[:live]
            for row in range(live):
                part = texts[order[row]][start : start + width]
                block[row, 1 : 1 + len(part)] = part
            states, rows, words = [], [], []
            for k in range(width):
                n = int(np.searchsorted(-lengths[:live], -(start + k), side="left"))
                state[:n] = self.step(block[:n, k], state[:n])[0]
                states.append(state[:n].copy())
                rows.append(np.arange(n))
                words.append(block[:n, k + 1])
            last[:live] = block[:, -1]
            row = np.concatenate(rows)
            total[:live] += np.bincount(row, self.log_probabilities(np.concatenate(states), np.concatenate(words)), minlength=live)
        out = np.zeros(len(texts))
        out[order] = total
        return out

    def start(self, counts: np.ndarray) -> None:
        """Begin with the frequency of every word, given by number."""
        counts = counts + 0.1
        words = counts[: self.rest].reshape(self.size, self.size)
        self.p["word_bias"][:] = np.log(words)
        self.p["class_bias"][:] = np.log(np.append(words.sum(axis=1), counts[self.rest]))
        self.forget_steps()

    def forget_steps(self) -> None:
        """Drop the running means of the gradients, after the weights were replaced."""
        self.mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        self.spread = {k: np.zeros_like(v) for k, v in self.p.items()}
        self.count = 0

    def train(self, stream: np.ndarray, rate: float) -> None:
        """One pass over a stream of texts, each closed by END, cut into parallel lanes; the last lane is filled up with ends."""
        lanes = min(LANES, 1 + len(stream) // (4 * WINDOW))
        steps = -(-len(stream) // lanes)
        stream = np.append(stream, np.full(lanes * steps - len(stream), END))
        cut = np.concatenate([np.full((1, lanes), END), stream.reshape(lanes, steps).T])
        state = np.zeros((lanes, STATE), np.float32)
        for start in range(0, steps, WINDOW):
            window = cut[start : start + WINDOW + 1]
            gradient, state = self.gradient(window, state)
            self.count += 1
            for k, g in gradient.items():
                g = np.clip(g / window.size, -1, 1)
                self.mean[k] += 0.1 * (g - self.mean[k])
                self.spread[k] += 0.01 * (g * g - self.spread[k])
                self.p[k] -= rate * (self.mean[k] / (1 - 0.9**self.count)) / (np.sqrt(self.spread[k] / (1 - 0.99**self.count)) + 1e-7)

    def weights(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.p.values()])

    def set_weights(self, flat: np.ndarray) -> None:
        at = 0
        for k, v in self.p.items():
            self.p[k] = flat[at : at + v.size].reshape(v.shape).astype(np.float32)
            at += v.size
        self.forget_steps()

    def gradient(self, window: np.ndarray, h: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of one window's negative log probability, and the state to go on from.

        ``window`` has a row per step and a column per lane; its first row was predicted before.
        """
        p, kept, states = self.p, [], []
        goes_on = (window[:-1] != END)[:, :, None].astype(np.float32)
        for before, same_text in zip(window[:-1], goes_on):
            h = h * same_text
            after, z, r, n = self.step(before, h)
            kept.append((h, z, r, n))
            states.append(after)
            h = after
        every, words = np.concatenate(states), window[1:].ravel()
        group = words // self.size
        g = {}
        error = np.exp(self._class_logs(every))
        error[group, np.arange(len(words))] -= 1
        g["classes"], g["class_bias"] = (error @ every).T, error.sum(axis=1)
        back = error.T @ p["classes"].T
        order, edges = _by_class(group, self.size)
        sorted_states = every[order]
        error = np.exp(self._word_logs(sorted_states, edges))
        error[words[order] % self.size, np.arange(len(order))] -= 1
        g["words"], g["word_bias"] = np.zeros_like(p["words"]), np.zeros_like(p["word_bias"])
        through = np.empty_like(sorted_states)
        for c, (a, b) in enumerate(zip(edges, edges[1:])):
            if b > a:
                own = error[:, a:b]
                g["words"][c], g["word_bias"][c] = (own @ sorted_states[a:b]).T, own.sum(axis=1)
                through[a:b] = own.T @ p["words"][c].T
        back[order] += through
        back = back.reshape(len(states), -1, STATE)
        carried, inputs = np.zeros_like(h), np.empty((len(states), len(h), 3 * STATE), np.float32)
        for k in reversed(range(len(states))):
            before, z, r, n = kept[k]
            d = back[k] + carried
            kept_on, d_new = d * (1 - z), d * z * (1 - n * n)
            d_reset = (d_new @ p["new"].T) * r
            inputs[k, :, :STATE] = kept_on * (n - before) * z
            inputs[k, :, STATE : 2 * STATE] = d_reset * before * (1 - r)
            inputs[k, :, 2 * STATE :] = d_new
            carried = (kept_on + d_reset + inputs[k, :, : 2 * STATE] @ p["gates"].T) * goes_on[k]
        inputs = inputs.reshape(-1, 3 * STATE)
        held = np.concatenate([k[0] for k in kept])
        g["gates"] = held.T @ inputs[:, : 2 * STATE]
        g["new"] = (held * np.concatenate([k[2] for k in kept])).T @ inputs[:, 2 * STATE :]
        read = window[:-1].ravel()
        g["x"] = np.stack([np.bincount(read, column, minlength=self.rest + 1) for column in inputs.T.copy()], axis=1).astype(np.float32)
        return g, h


def _by_class(group: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all classes but the last one, sorted by class, and where each class starts and ends."""
    order = np.argsort(group.astype(np.int16 if classes < 1 << 15 else np.int64), kind="stable")
    edges = np.searchsorted(group[order], np.arange(classes + 1))
    return order[: edges[-1]], edges
