"""A tagger of characters: a bidirectional LSTM whose tag sequence is chosen by a CRF, in numpy.

Arrays have the place in the window first, then the window.  Both directions
run as one, so each step is a few operations on all windows at once.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

HIDDEN = 24
BATCH = 64
LEARNING_RATE = 0.015


@dataclass
class Tagger:
    """Weights of the network and of the CRF's transitions."""

    enter: np.ndarray  # (2, characters, 4 * hidden)
    recur: np.ndarray  # (2, hidden, 4 * hidden)
    leave: np.ndarray  # (2 * hidden, tags)
    bias: np.ndarray  # (tags,)
    follow: np.ndarray  # (tags, tags); -inf where one tag cannot follow another

    @property
    def weights(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def run(self, codes: np.ndarray) -> dict[str, np.ndarray]:
        """Tag scores of windows of characters (place, window), with what learning needs."""
        length, n = codes.shape
        hidden = self.recur.shape[1]
        entered = np.stack([self.enter[0][codes], self.enter[1][codes[::-1]]], axis=1)
        slope = np.repeat(np.array([0.5, 1], dtype=np.float32), [3 * hidden, hidden])
        gates = np.empty((length, 2, n, 4 * hidden), dtype=np.float32)
        cell, state = (np.zeros((length + 1, 2, n, hidden), dtype=np.float32) for _ in range(2))
        for t in range(length):
            z = np.tanh((entered[t] + state[t] @ self.recur) * slope, out=gates[t])
            z[..., : 3 * hidden] += 1
            z[..., : 3 * hidden] *= 0.5  # sigmoid gates: let in, keep, let out
            into, keep, out, new = np.split(z, 4, axis=-1)
            cell[t + 1] = keep * cell[t] + into * new
            state[t + 1] = out * np.tanh(cell[t + 1])
        seen = np.concatenate([state[1:, 0], state[:0:-1, 1]], axis=-1)
        return {"scores": seen @ self.leave + self.bias, "seen": seen, "gates": gates, "cell": cell, "state": state}

    def tags(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi)."""
        scores = self.run(codes)["scores"]
        best, came = scores[0], np.zeros(scores.shape, dtype=np.int8)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.follow
            came[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        out = np.empty(codes.shape, dtype=np.int8)
        out[-1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            out[t - 1] = np.take_along_axis(came[t], out[t][:, None].astype(np.int64), axis=1)[:, 0]
        return out


def crf_slopes(scores: np.ndarray, follow: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log-likelihood of tag sequences, and its slope by tag scores and transitions."""
    length, n, kinds = scores.shape
    top = scores.max(axis=2, keepdims=True)
    here, step = np.exp(scores - top), np.exp(follow)
    ahead, back = np.empty_like(here), np.empty_like(here)
    size = np.empty((length, n, 1), dtype=scores.dtype)
    for t in range(length):
        ahead[t] = here[t] if t == 0 else (ahead[t - 1] @ step) * here[t]
        size[t] = ahead[t].sum(axis=1, keepdims=True)
        ahead[t] /= size[t]
    back[-1] = 1
    for t in range(length - 1, 0, -1):
        back[t - 1] = (here[t] * back[t]) @ step.T / size[t]
    by_score = ahead * back
    by_score /= by_score.sum(axis=2, keepdims=True)
    by_step = np.einsum("tni,tnj->ij", ahead[:-1], here[1:] * back[1:] / size[1:]) * step
    gold = np.take_along_axis(scores, tags[..., None], axis=2).sum() + follow[tags[:-1], tags[1:]].sum()
    loss = float(np.log(size).sum() + top.sum() - gold) / n
    np.put_along_axis(by_score, tags[..., None], np.take_along_axis(by_score, tags[..., None], axis=2) - 1, axis=2)
    np.subtract.at(by_step, (tags[:-1], tags[1:]), 1)
    return loss, by_score / n, by_step / n


def slopes(model: Tagger, codes: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Loss on labelled windows and its slope by every weight."""
    ran = model.run(codes)
    loss, by_score, by_follow = crf_slopes(ran["scores"], model.follow, tags)
    length, n = codes.shape
    hidden = model.recur.shape[1]
    by_seen = by_score @ model.leave.T
    by_state = np.stack([by_seen[..., :hidden], by_seen[::-1, :, hidden:]], axis=1)
    by_gates = np.empty_like(ran["gates"])
    next_state = next_cell = np.zeros((2, n, hidden), dtype=np.float32)
    for t in range(length - 1, -1, -1):
        into, keep, out, new = np.split(ran["gates"][t], 4, axis=-1)
        shown = np.tanh(ran["cell"][t + 1])
        state = by_state[t] + next_state
        cell = next_cell + state * out * (1 - shown * shown)
        by_gates[t] = np.concatenate([cell * new * into * (1 - into), cell * ran["cell"][t] * keep * (1 - keep),
                                      state * shown * out * (1 - out), cell * into * (1 - new * new)], axis=-1)
        next_state, next_cell = by_gates[t] @ model.recur.transpose(0, 2, 1), cell * keep
    one_hot = lambda c: (np.arange(model.enter.shape[1])[:, None] == c.ravel()).astype(np.float32)
    flat = lambda x, way: x[:, way].reshape(length * n, -1)
    by_enter = np.stack([one_hot(c) @ flat(by_gates, way) for way, c in enumerate((codes, codes[::-1]))])
    by_recur = np.stack([flat(ran["state"][:-1], way).T @ flat(by_gates, way) for way in (0, 1)])
    by_leave = ran["seen"].reshape(length * n, -1).T @ by_score.reshape(length * n, -1)
    return loss, [by_enter, by_recur, by_leave, by_score.sum(axis=(0, 1)), by_follow]


def new_tagger(characters: int, allowed: np.ndarray, hidden: int = HIDDEN, seed: int = 0) -> Tagger:
    """An untrained tagger; ``allowed[i, j]`` says whether tag j may follow tag i."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(hidden), shape).astype(np.float32)
    model = Tagger(draw(2, characters, 4 * hidden), draw(2, hidden, 4 * hidden), draw(2 * hidden, len(allowed)),
                   np.zeros(len(allowed), dtype=np.float32), np.where(allowed, 0, -np.inf).astype(np.float32))
    model.enter[..., hidden : 2 * hidden] += 1  # start by keeping what is in the cells
    return model


def train(model: Tagger, codes: np.ndarray, tags: np.ndarray, steps: int, seed: int = 0) -> list[float]:
    """Fit to labelled windows (Adam); returns the loss of each step."""
    rng, losses = np.random.default_rng(seed), []
    speed, size = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    for step in range(1, steps + 1):
        some = rng.integers(codes.shape[1], size=min(BATCH, codes.shape[1]))
        loss, found = slopes(model, codes[:, some], tags[:, some])
        losses.append(loss)
        length = np.sqrt(sum(float((s * s).sum()) for s in found))
        rate = LEARNING_RATE * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for w, s, v, q in zip(model.weights, found, speed, size):
            s = s * min(1, 5 / length)
            v += 0.1 * (s - v)
            q += 0.01 * (s * s - q)
            w -= (rate * v / (np.sqrt(q) + 1e-8)).astype(w.dtype)
    return losses
