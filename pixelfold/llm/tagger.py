"""Character tagger: a bidirectional LSTM with CRF transitions, in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SYMBOLS = 129


def symbols(text: str) -> np.ndarray:
    """One number per character: its ASCII code, or 128."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32), SYMBOLS - 1).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class Tagger:
    """Weights by name: input, recurrent and output weights of both directions, and transitions between tags."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, tags: int, hidden: int = 16, seed: int = 0) -> Tagger:
        draw = np.random.default_rng(seed)
        weights = {"trans": np.zeros((tags, tags)), "bias": np.zeros(tags)}
        for way in ("forth", "back"):
            weights[f"{way}_in"] = draw.normal(0, 0.3, (SYMBOLS, 4 * hidden))
            weights[f"{way}_in"][:, hidden : 2 * hidden] += 1
            weights[f"{way}_own"] = draw.normal(0, hidden**-0.5, (hidden, 4 * hidden))
            weights[f"{way}_out"] = draw.normal(0, hidden**-0.5, (hidden, tags))
        return cls({name: value.astype(np.float32) for name, value in weights.items()})

    def _run(self, text: np.ndarray, way: str) -> list[tuple[np.ndarray, ...]]:
        """Gates, cell and output after each character, `text` being characters by rows."""
        inputs, own = self.weights[f"{way}_in"], self.weights[f"{way}_own"]
        size = own.shape[0]
        cell = output = np.zeros((text.shape[1], size), dtype=np.float32)
        states = []
        for now in text:
            gates = inputs[now] + output @ own
            opened, fresh = _sigmoid(gates[:, : 3 * size]), np.tanh(gates[:, 3 * size :])
            before = cell
            cell = opened[:, size : 2 * size] * before + opened[:, :size] * fresh
            squashed = np.tanh(cell)
            states.append((opened, fresh, before, squashed, output))
            output = opened[:, 2 * size :] * squashed
        states.append((output,))
        return states

    def emissions(self, text: np.ndarray) -> np.ndarray:
        """Score of each tag for each character of equally long texts, by characters, texts and tags."""
        total = self.weights["bias"]
        for way, order in (("forth", slice(None)), ("back", slice(None, None, -1))):
            states = self._run(text[order], way)
            total = total + (np.stack([state[-1] for state in states[1:]]) @ self.weights[f"{way}_out"])[order]
        return total

    def gradients(self, text: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradient."""
        length, rows = text.shape
        states = {"forth": self._run(text, "forth"), "back": self._run(text[::-1], "back")}
        outputs = {way: np.stack([state[-1] for state in found[1:]]) for way, found in states.items()}
        emitted = outputs["forth"] @ self.weights["forth_out"] + (outputs["back"] @ self.weights["back_out"])[::-1] + self.weights["bias"]
        trans = self.weights["trans"]
        ahead, behind = np.empty_like(emitted), np.zeros_like(emitted)
        ahead[0] = emitted[0]
        for t in range(1, length):
            ahead[t] = emitted[t] + _log_sum(ahead[t - 1][:, :, None] + trans, 1)
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(trans + (emitted[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        known = np.eye(len(trans), dtype=np.float32)[tags]
        error = (np.exp(ahead + behind - total[:, None]) - known) / rows
        joint = np.exp(ahead[:-1, :, :, None] + trans + (emitted[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
        grads = {"bias": error.sum(axis=(0, 1)), "trans": (joint.sum(axis=(0, 1)) - np.einsum("tri,trj->ij", known[:-1], known[1:])) / rows}
        gold = (emitted * known).sum() + trans[tags[:-1], tags[1:]].sum()
        for way, order in (("forth", slice(None)), ("back", slice(None, None, -1))):
            grads |= self._back(text[order], states[way], outputs[way], error[order], way)
        return float((total.sum() - gold) / rows), grads

    def _back(self, text: np.ndarray, states: list, outputs: np.ndarray, error: np.ndarray, way: str) -> dict[str, np.ndarray]:
        own, out = self.weights[f"{way}_own"], self.weights[f"{way}_out"]
        size = own.shape[0]
        from_inputs, from_own = np.zeros_like(self.weights[f"{way}_in"]), np.zeros_like(own)
        to_output = to_cell = np.zeros((text.shape[1], size), dtype=np.float32)
        for t in range(len(text) - 1, -1, -1):
            opened, fresh, before, squashed, previous = states[t]
            let_in, keep, let_out = opened[:, :size], opened[:, size : 2 * size], opened[:, 2 * size :]
            to_output = to_output + error[t] @ out.T
            to_cell = to_cell + to_output * let_out * (1 - squashed**2)
            slopes = np.concatenate([to_cell * fresh, to_cell * before, to_output * squashed], axis=1) * opened * (1 - opened)
            slopes = np.concatenate([slopes, to_cell * let_in * (1 - fresh**2)], axis=1)
            np.add.at(from_inputs, text[t], slopes)
            from_own += previous.T @ slopes
            to_output, to_cell = slopes @ own.T, to_cell * keep
        return {f"{way}_in": from_inputs, f"{way}_own": from_own, f"{way}_out": np.einsum("trh,trk->hk", outputs, error)}

    def best_tags(self, emitted: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Most likely tags of texts of different lengths; `emitted` has characters, texts and tags, padded at the end."""
        trans = self.weights["trans"]
        score, back = emitted[0].copy(), np.zeros(emitted.shape, dtype=np.int8)
        for t in range(1, len(emitted)):
            ways = score[:, :, None] + trans
            back[t] = ways.argmax(axis=1)
            score = np.where((t < lengths)[:, None], ways.max(axis=1) + emitted[t], score)
        rows = np.arange(emitted.shape[1])
        tags = np.zeros(emitted.shape[:2], dtype=np.int64)
        last = score.argmax(axis=1)
        for t in range(len(emitted) - 1, -1, -1):
            tags[t] = last
            last = np.where(t < lengths, back[t][rows, last], last) if t else last
        return tags


def train(texts: np.ndarray, tags: np.ndarray, kinds: int, steps: int = 200, batch: int = 32, rate: float = 0.025, seed: int = 0) -> Tagger:
    """Fit a tagger to equally long texts, by texts and characters, with Adam; the same input gives the same weights."""
    tagger, draw = Tagger.fresh(kinds, seed=seed), np.random.default_rng(seed)
    mean = {name: np.zeros_like(value) for name, value in tagger.weights.items()}
    square = {name: np.zeros_like(value) for name, value in tagger.weights.items()}
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(texts), batch)
        _, grads = tagger.gradients(texts[rows].T, tags[rows].T)
        scale = min(1.0, 5.0 / (1e-9 + np.sqrt(sum(float((grad**2).sum()) for grad in grads.values()))))
        for name, grad in grads.items():
            mean[name] = 0.9 * mean[name] + 0.1 * scale * grad
            square[name] = 0.99 * square[name] + 0.01 * (scale * grad) ** 2
            change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
            tagger.weights[name] = (tagger.weights[name] - rate * (1 - 0.9 * step / steps) * change).astype(np.float32)
    return tagger
