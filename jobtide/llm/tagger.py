"""A character tagger: an LSTM in each direction under a chain of tag transitions.

All windows of a batch are worked on at once, character by character.  The
characters act on the gates through one table each way, so that there is no
separate embedding.
"""

from __future__ import annotations

import numpy as np

CODES = 129  # ASCII, and one code for all else


def codes(text: str, width: int) -> np.ndarray:
    """Character codes of a window, filled up with code 0."""
    found = np.zeros(width, dtype=np.int64)
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")[:width]
    found[:len(points)] = np.minimum(points, CODES - 1)
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Tagger:
    """Weights of the tagger; ``train`` changes them, ``decode`` names each character's tag."""

    def __init__(self, tags: int, hidden: int = 12, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {
            **{f"table{d}": draw.normal(0, 0.3, (CODES, 4 * hidden)) for d in "fb"},
            **{f"back{d}": draw.normal(0, 0.3, (hidden, 4 * hidden)) for d in "fb"},
            "out": draw.normal(0, 0.3, (2 * hidden, tags)), "bias": np.zeros(tags), "moves": np.zeros((tags, tags)),
        }

    def _run(self, chars: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states, first axis time, of one direction."""
        table, back, n = self.weights[f"table{way}"], self.weights[f"back{way}"], self.hidden
        h = c = np.zeros((chars.shape[1], n))
        states = np.empty((len(chars), chars.shape[1], n))
        for t in range(len(chars)):
            z = table[chars[t]] + h @ back
            gates, new = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            before, h_before = c, h
            c = gates[:, n:2 * n] * c + gates[:, :n] * new
            bent = np.tanh(c)
            h = gates[:, 2 * n:] * bent
            states[t] = h
            if keep is not None:
                keep.append((gates, new, before, bent, h_before))
        return states

    def _learn(self, chars: np.ndarray, way: str, kept: list, wanted: np.ndarray, grads: dict) -> None:
        """Add the gradients of one direction, given those of its hidden states."""
        back, n = self.weights[f"back{way}"], self.hidden
        table = grads[f"table{way}"] = np.zeros((CODES, 4 * n))
        grads[f"back{way}"] = np.zeros_like(back)
        dh = dc = np.zeros(wanted.shape[1:])
        for t in reversed(range(len(chars))):
            gates, new, before, bent, h_before = kept[t]
            i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            dh = dh + wanted[t]
            dc = dc + dh * o * (1 - bent ** 2)
            dz = np.concatenate([dc * new, dc * before, dh * bent], axis=1) * gates * (1 - gates)
            dz = np.concatenate([dz, dc * i * (1 - new ** 2)], axis=1)
            np.add.at(table, chars[t], dz)
            grads[f"back{way}"] += h_before.T @ dz
            dh, dc = dz @ back.T, dc * f

    def gradients(self, chars: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean loss of the true tag sequences and its gradients; first axis time."""
        kept: dict[str, list] = {"f": [], "b": []}
        ahead, behind = self._run(chars, "f", kept["f"]), self._run(chars[::-1], "b", kept["b"])[::-1]
        states = np.concatenate([ahead, behind], axis=2)
        scores = states @ self.weights["out"] + self.weights["bias"]
        length, batch, count = scores.shape
        top = scores.max(axis=2, keepdims=True)
        local, moves = np.exp(scores - top), np.exp(self.weights["moves"])
        before, total = np.empty_like(scores), top[..., 0].sum(axis=0)
        now = local[0]
        for t in range(length):
            now = local[t] if t == 0 else (now @ moves) * local[t]
            size = now.sum(axis=1, keepdims=True)
            total += np.log(size[:, 0])
            before[t] = now = now / size
        hot = np.eye(count)[tags]
        true = (scores * hot).sum(axis=(0, 2)) + self.weights["moves"][tags[:-1], tags[1:]].sum(axis=0)
        after, moved = np.ones((batch, count)), np.zeros_like(moves)
        share = np.empty_like(scores)
        for t in reversed(range(length)):
            both = before[t] * after
            share[t] = both / both.sum(axis=1, keepdims=True)
            if t:
                ahead_of = local[t] * after
                norm = ((before[t - 1] @ moves) * ahead_of).sum(axis=1, keepdims=True)
                moved += moves * (before[t - 1].T @ (ahead_of / norm))
                after = ahead_of @ moves.T
                after /= after.sum(axis=1, keepdims=True)
        np.add.at(moved, (tags[:-1].ravel(), tags[1:].ravel()), -1)
        wrong = (share - hot) / batch
        grads = {"moves": moved / batch, "bias": wrong.sum(axis=(0, 1)),
                 "out": np.tensordot(states, wrong, axes=([0, 1], [0, 1]))}
        wanted = wrong @ self.weights["out"].T
        self._learn(chars, "f", kept["f"], wanted[..., :self.hidden], grads)
        self._learn(chars[::-1], "b", kept["b"], wanted[::-1, :, self.hidden:], grads)
        return float((total - true).mean()), grads

    def train(self, windows: np.ndarray, tags: np.ndarray, steps: int = 500, batch: int = 48,
              rate: float = 0.02, seed: int = 1) -> None:
        """Adam over random batches of windows (rows) and their tags."""
        draw = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1 if len(windows) else 1):
            chosen = draw.integers(len(windows), size=batch)
            _, grads = self.gradients(windows[chosen].T, tags[chosen].T)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                g = np.clip(g, -1, 1)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] -= (pace * first[k] / (1 - 0.9 ** step)
                                    / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8))

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (row)."""
        chars = windows.T
        states = np.concatenate([self._run(chars, "f"), self._run(chars[::-1], "b")[::-1]], axis=2)
        scores = states @ self.weights["out"] + self.weights["bias"]
        best, came = scores[0], np.empty(scores.shape, dtype=np.int64)
        for t in range(1, len(scores)):
            options = best[:, :, None] + self.weights["moves"]
            came[t] = options.argmax(axis=1)
            best = options.max(axis=1) + scores[t]
        path = np.empty(chars.shape, dtype=np.int64)
        path[-1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            path[t - 1] = came[t][np.arange(len(windows)), path[t]]
        return path.T
