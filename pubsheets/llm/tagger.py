"""A character tagger: bidirectional LSTM with CRF transitions, trained in numpy.

Trained from texts with labelled spans. Characters are read one by one; the two
LSTM directions give each tag a score at each position, and the transition scores of
a linear-chain CRF decide which tags may follow each other.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Sequence
from functools import cache

import numpy as np

# Characters of a training text.
WINDOW = 96
# Long texts are read in windows of this size, which share ``OVERLAP`` characters with the next.
READ, OVERLAP = 480, 48
# Windows read at once. With more, the states of the LSTM outgrow the processor's cache.
TOGETHER = 400
HIDDEN = 16
# Size of the vector that stands for a character.
VECTOR = 16
PAD, UPPER, LOWER, SPACE, OTHER = range(5)
SYMBOLS = 5 + 95


def _code(c: str) -> int:
    if " " <= c <= "~":
        return ord(c) - 32 + 5
    return UPPER if c.isupper() else LOWER if c.isalpha() else SPACE if c.isspace() else OTHER


@cache
def _table() -> np.ndarray:
    """The code of every character of the basic plane."""
    return np.array([_code(chr(i)) for i in range(1 << 16)], np.uint8)


def codes(text: str) -> np.ndarray:
    """Printable ASCII by itself; other characters as letters, white space or the rest."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    out = _table().take(points, mode="clip")
    for i in np.flatnonzero(points >= 1 << 16):
        out[i] = _code(text[i])
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Tags 0 (outside), then begin and inside of each kind in turn."""

    def __init__(self, kinds: Sequence[str], hidden: int = HIDDEN, seed: int = 0):
        self.kinds = list(kinds)
        tags, r = 1 + 2 * len(self.kinds), np.random.default_rng(seed)
        draw = lambda *shape: (r.standard_normal(shape) * 0.2).astype(np.float32)
        self.p = {"out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "next": np.zeros((tags, tags), np.float32)}
        self.p["symbols"] = draw(SYMBOLS, VECTOR) * 5
        for side in ("f", "b"):
            self.p["x" + side], self.p["h" + side] = draw(VECTOR, 4 * hidden), draw(hidden, 4 * hidden)

    def _lstm(self, x: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, text, unit); ``keep`` gets what the gradient needs."""
        wx, wh = self.p["symbols"] @ self.p["x" + side], self.p["h" + side]
        n = wh.shape[0]
        h = c = np.zeros((x.shape[1], n), np.float32)
        out = np.empty((*x.shape, n), np.float32)
        for t, now in enumerate(x):
            z = wx[now] + h @ wh
            gates, g = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            before = h, c
            c = f * c + i * g
            squashed = np.tanh(c)
            h = out[t] = o * squashed
            if keep is not None:
                keep.append((*before, i, f, o, g, squashed))
        return out

    def _lstm_gradient(self, x: np.ndarray, side: str, kept: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the symbols' vectors, and the weights of input and hidden units."""
        symbols, wx, wh = self.p["symbols"], self.p["x" + side], self.p["h" + side]
        d_read, d_wh = np.zeros((SYMBOLS, wx.shape[1]), np.float32), np.zeros_like(wh)
        d_h = d_c = 0
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, squashed = kept[t]
            d_h = d_out[t] + d_h
            d_c = d_h * o * (1 - squashed**2) + d_c
            d_z = np.concatenate((d_c * g * i * (1 - i), d_c * c * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)), axis=1)
            d_wh += h.T @ d_z
            d_read += np.eye(SYMBOLS, dtype=np.float32)[x[t]].T @ d_z
            d_h, d_c = d_z @ wh.T, d_c * f
        return d_read @ wx.T, symbols.T @ d_read, d_wh

    def _scores(self, x: np.ndarray, keep: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        f, b = keep or (None, None)
        hidden = np.concatenate((self._lstm(x, "f", f), self._lstm(x[::-1], "b", b)[::-1]), axis=2)
        return hidden, hidden @ self.p["out"] + self.p["bias"]

    def _step(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags ``y`` and its gradient."""
        kept = [], []
        hidden, e = self._scores(x, kept)
        move, (steps, n) = self.p["next"], x.shape
        ahead, behind = [e[0]], [np.zeros_like(e[0])]
        for t in range(1, steps):
            ahead.append(_log_sum(ahead[-1][:, :, None] + move, 1) + e[t])
            behind.append(_log_sum(move + (e[steps - t] + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)
        d_e, d_move = np.empty_like(e), np.zeros_like(move)
        rows = np.arange(n)
        gold = np.zeros(n)
        for t in range(steps):
            d_e[t] = np.exp(ahead[t] + behind[t] - total[:, None])
            d_e[t, rows, y[t]] -= 1
            gold += e[t, rows, y[t]]
            if t:
                joint = ahead[t - 1][:, :, None] + move + (e[t] + behind[t])[:, None, :] - total[:, None, None]
                d_move += np.exp(joint).sum(axis=0)
                np.add.at(d_move, (y[t - 1], y[t]), -1)
                gold += move[y[t - 1], y[t]]
        d_e /= n
        flat = d_e.reshape(-1, e.shape[2])
        d_hidden = d_e @ self.p["out"].T
        half = hidden.shape[2] // 2
        grad = {"out": hidden.reshape(len(flat), -1).T @ flat, "bias": flat.sum(axis=0), "next": d_move / n}
        ahead_symbols, grad["xf"], grad["hf"] = self._lstm_gradient(x, "f", kept[0], d_hidden[:, :, :half])
        back_symbols, grad["xb"], grad["hb"] = self._lstm_gradient(x[::-1], "b", kept[1], d_hidden[::-1, :, half:])
        grad["symbols"] = ahead_symbols + back_symbols
        return float((total - gold).mean()), grad

    def train(self, texts: Sequence[str], spans: Sequence[Sequence[tuple[str, int, int]]],
              epochs: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 0) -> list[float]:
        """Fit by Adam to texts of at most ``WINDOW`` characters; returns the mean loss of each epoch."""
        x, y = np.full((WINDOW, len(texts)), PAD), np.zeros((WINDOW, len(texts)), np.int64)
        for k, (text, own) in enumerate(zip(texts, spans)):
            x[: len(text), k] = codes(text)
            for kind, start, end in own:
                tag = 1 + 2 * self.kinds.index(kind)
                y[start:end, k] = tag + 1
                y[start, k] = tag
        r, losses, step = np.random.default_rng(seed), [], 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for epoch in range(epochs):
            order, loss = r.permutation(len(texts)), []
            for lo in range(0, len(order), batch):
                pick = order[lo : lo + batch]
                value, grad = self._step(x[:, pick], y[:, pick])
                loss.append(value)
                step += 1
                size = np.sqrt(sum(float((g**2).sum()) for g in grad.values()))
                for k, g in grad.items():
                    g = g * min(1.0, 5 / (size + 1e-9))
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    pace = rate * (1 - epoch / epochs)
                    self.p[k] -= (pace * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
            losses.append(float(np.mean(loss)))
        return losses

    def _read(self, x: np.ndarray) -> np.ndarray:
        """The tag scores of ``_scores`` as (time, tag, text), without what training needs.

        Both directions move together, and texts lie side by side in memory, so that each
        operation runs over long rows. As sigmoid(x) = (1 + tanh(x / 2)) / 2, one tanh serves
        all gates. The hidden states stand doubled, and the weights that read them are halved.
        """
        n, symbols, (steps, texts) = self.p["hf"].shape[0], self.p["symbols"], x.shape
        weights = [np.concatenate((self.p["x" + side], self.p["h" + side] / 2)) for side in "fb"]
        for w in weights:
            w[:, : 3 * n] /= 2
        states = np.empty((steps, 2, n, texts), np.float32)
        into = np.zeros((2, VECTOR + n, texts), np.float32)
        gates = np.empty((2, 4 * n, texts), np.float32)
        i, f, o, g = (gates[:, k * n : (k + 1) * n] for k in range(4))
        c, h = np.zeros((2, n, texts), np.float32), into[:, VECTOR:]
        for t in range(steps):
            into[0, :VECTOR], into[1, :VECTOR] = symbols[x[t]].T, symbols[x[-1 - t]].T
            for side, w in enumerate(weights):
                np.dot(w.T, into[side], out=gates[side])
            np.tanh(gates, out=gates)
            gates[:, : 3 * n] += 1
            c *= f
            i *= g
            c += i
            c /= 2
            np.multiply(o, np.tanh(c, out=g), out=h)
            states[t, 0], states[-1 - t, 1] = h
        return (self.p["out"].T / 2) @ states.reshape(steps, 2 * n, texts) + self.p["bias"][:, None]

    def _open(self, scores: np.ndarray) -> np.ndarray:
        """Where (time, text) a span may lie; everywhere else the best path is outside.

        By staying outside a path gives up at most its best score at each position and the
        best moves into, within and out of spans. No best path has a span that gains nothing by this bound.
        """
        move = self.p["next"] - self.p["next"][0, 0]
        within = move[1:, 1:].max()
        gain = np.cumsum(scores[:, 1:].max(axis=1) - scores[:, 0] + within, axis=0, dtype=np.float64)
        before = np.minimum.accumulate(np.concatenate((np.zeros_like(gain[:1]), gain[:-1])), axis=0)
        after = np.maximum.accumulate(gain[::-1], axis=0)[::-1]
        # A span at either end of the text lacks one of the two moves.
        ends = max(move[0, 1:].max(), 0) + max(move[1:, 0].max(), 0) - within
        return after - before + ends > -1e-3

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tags (time, text) of encoded windows, by Viterbi over the stretches that may hold spans."""
        scores, move, steps = self._read(x), self.p["next"], len(x)
        tags = np.zeros(x.shape, np.int8)
        is_open = np.zeros((x.shape[1], steps + 2), np.int8)
        is_open[:, 1:-1] = self._open(scores).T
        turns = np.diff(is_open, axis=1)
        (text, first), (_, last) = np.nonzero(turns == 1), np.nonzero(turns == -1)
        # A stretch takes in the position outside on either side, if there is one.
        first, last = np.maximum(first - 1, 0), np.minimum(last, steps - 1)
        size = last - first + 1
        by_size = np.argsort(size, kind="stable")
        # Stretches of like length are read together.
        for some in np.split(by_size, np.searchsorted(size[by_size], 2 ** np.arange(3, 12))):
            if not len(some):
                continue
            own, lo, end = text[some], first[some], size[some] - 1
            at = np.minimum(lo + np.arange(end.max() + 1)[:, None], steps - 1)
            best = np.ascontiguousarray(scores[at, :, own].transpose(0, 2, 1))
            for before, now in zip(best, best[1:]):
                now += (before[:, None] + move[:, :, None]).max(axis=0)
            # From the column after the last tag on, nothing is added for the tag that follows.
            none, path = len(move), np.zeros((len(best) + 1, len(some)), np.int8)
            into = np.concatenate((move, np.zeros((none, 1), move.dtype)), axis=1)
            tag = np.full(len(some), none)
            for t in range(len(best) - 1, -1, -1):
                tag = np.where(t <= end, (best[t] + into.take(tag, axis=1)).argmax(axis=0), none)
                path[t] = tag
            t, inside = np.nonzero((path > 0) & (path < none))
            tags[lo[inside] + t, own[inside]] = path[t, inside]
        return tags

    def find(self, texts: Sequence[str]) -> list[list[tuple[str, int, int]]]:
        """The spans of each text as (kind, start, end).

        Long texts are read in overlapping windows. Spans of one kind that overlap or
        touch across windows are one span; of different kinds the longer stays.
        """
        windows = [(k, lo) for k, t in enumerate(texts) for lo in range(0, max(1, len(t) - OVERLAP), READ - OVERLAP)]
        # Windows of like length stand together, so that short texts aren't read as long ones.
        size = lambda w: min(READ, len(texts[w[0]]) - w[1])
        windows.sort(key=size)
        found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        encoded = codes("".join(texts))
        first = [0, *itertools.accumulate(map(len, texts))]
        for at in range(0, len(windows), TOGETHER):
            some = windows[at : at + TOGETHER]
            x = np.full((len(some), max(1, size(some[-1]))), PAD, np.uint8)
            for own, (k, lo) in zip(x, some):
                part = encoded[first[k] + lo : min(first[k] + lo + READ, first[k + 1])]
                own[: len(part)] = part
            tags = self.decode(np.ascontiguousarray(x.T))
            for w in np.flatnonzero(tags.any(axis=0)):
                k, lo = some[w]
                own, start = tags[:, w].tolist() + [0], None
                for t, tag in enumerate(own):
                    kind = (tag + 1) // 2
                    if start is not None and (kind != start[0] or tag % 2):
                        found[k].append((self.kinds[start[0] - 1], lo + start[1], min(lo + t, len(texts[k]))))
                        start = None
                    if kind and start is None:
                        start = kind, t
        return [reconcile(spans) for spans in found]


def reconcile(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Join overlapping spans of one kind, then keep the longer where kinds disagree."""
    joined: list[tuple[str, int, int]] = []
    for kind, start, end in sorted(spans):
        if joined and joined[-1][0] == kind and start < joined[-1][2]:
            joined[-1] = kind, joined[-1][1], max(end, joined[-1][2])
        else:
            joined.append((kind, start, end))
    # Kept spans don't overlap, so only the neighbours in order matter.
    kept: list[tuple[int, int, str]] = []
    for kind, start, end in sorted(joined, key=lambda s: (s[1] - s[2], s)):
        i = bisect.bisect_left(kept, (start,))
        if start < end and (i == 0 or kept[i - 1][1] <= start) and (i == len(kept) or end <= kept[i][0]):
            kept.insert(i, (start, end, kind))
    return [(kind, start, end) for start, end, kind in kept]
