"""A small gated recurrent network over word classes, in NumPy."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from pillbox.llm.batches import ends_of, gathered

HIDDEN = 32
STREAMS, WINDOW = 256, 16
RATE = 0.004


def sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class GatedNetwork:
    """Predicts the class of the next token from all before it. Class 0 ends a text and begins the next."""

    def __init__(self, classes: int, hidden: int = HIDDEN, seed: int = 5):
        rng = np.random.default_rng(seed)
        small = lambda *shape: (rng.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)
        self.weights = {
            "input": small(classes, 3 * hidden), "gates": small(hidden, 2 * hidden), "state": small(hidden, hidden),
            "bias": np.zeros(3 * hidden, np.float32), "out": small(hidden, classes), "prior": np.zeros(classes, np.float32),
        }
        self.hidden = hidden

    def parts(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """What each class adds to update gate, reset gate and new state, and the weights of the state before in these. Arrays of
        their own are read faster than columns of one."""
        w, n = self.weights, self.hidden
        thirds = lambda values: [np.ascontiguousarray(values[:, i : i + n]) for i in range(0, values.shape[1], n)]
        return thirds(w["input"] + w["bias"]), [*thirds(w["gates"]), w["state"]]

    @staticmethod
    def step(x: list[np.ndarray], h: np.ndarray, inner: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """The state after tokens that add ``x``, with the weights ``inner`` of the state before, and what its gradient needs."""
        update, reset = h @ inner[0], h @ inner[1]
        update += x[0]
        reset += x[1]
        sigmoid(update)
        held = sigmoid(reset) * h
        new = held @ inner[2]
        new += x[2]
        np.tanh(new, out=new)
        after = new - h
        after *= update
        after += h
        return after, update, reset, new, held

    def logits(self, h: np.ndarray) -> np.ndarray:
        """Log chance of each class (a row each, which NumPy adds up fastest) after each state, but for a constant per state."""
        out = self.weights["out"].T @ h.T
        out += self.weights["prior"][:, None]
        out -= out.max(0)
        return out

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def set_flat(self, row: np.ndarray) -> None:
        ends = np.cumsum([w.size for w in self.weights.values()])
        self.weights = {k: part.reshape(w.shape).astype(np.float32) for (k, w), part in zip(self.weights.items(), np.split(row, ends[:-1]))}

    def fit(self, slices: Iterable[np.ndarray]) -> int:
        """Truncated backpropagation through time, once over all ``slices`` (rows of texts, each ended by class 0),
        each read as parallel streams. States pass from window to window, gradients don't. Returns the number of tokens."""
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        n = read = 0
        for tokens in slices:
            n = self._fit(tokens, first, second, n)
            read += len(tokens)
        return read

    def _fit(self, tokens: np.ndarray, first: dict, second: dict, n: int) -> int:
        streams = min(STREAMS, max(1, len(tokens) // (2 * WINDOW)))
        rows = tokens[: len(tokens) // streams * streams].reshape(streams, -1).T
        h, last = np.zeros((streams, self.hidden), np.float32), np.zeros(streams, np.int64)
        for at in range(0, len(rows), WINDOW):
            gradient, h, last = self._window(rows[at : at + WINDOW], last, h)
            n += 1
            size = np.sqrt(sum((g * g).sum() for g in gradient.values()))
            for k, g in gradient.items():
                g *= min(1.0, 1.0 / (size + 1e-9))
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] -= RATE * (first[k] / (1 - 0.9**n)) / (np.sqrt(second[k] / (1 - 0.99**n)) + 1e-8)
        return n

    def _window(self, rows: np.ndarray, last: np.ndarray, h: np.ndarray) -> tuple[dict, np.ndarray, np.ndarray]:
        w = self.weights
        given = np.concatenate([last[None], rows[:-1]])
        kept = (given != 0).astype(np.float32)[:, :, None]  # a new text starts afresh
        added, inner = self.parts()
        x = [part.take(given, 0) for part in added]
        shape = *given.shape, self.hidden
        before, held, from_out, d_update, d_reset, d_new = (np.empty(shape, np.float32) for _ in range(6))
        d_out, d_prior = np.zeros_like(w["out"]), np.zeros_like(w["prior"])
        seen, each = [], np.arange(len(h))
        for t in range(len(rows)):
            np.multiply(h, kept[t], out=before[t])
            h, *gates, held[t] = self.step([part[t] for part in x], before[t], inner)
            seen.append(gates)
            wrong = self.logits(h)
            np.exp(wrong, out=wrong)
            wrong *= 1 / (wrong.sum(0) * rows.size)
            wrong[rows[t], each] -= 1 / rows.size
            from_out[t] = wrong.T @ w["out"].T
            d_out += h.T @ wrong.T
            d_prior += wrong.sum(1)
        flat = lambda values: values.reshape(-1, values.shape[-1])
        outer = [np.ascontiguousarray(part.T) for part in inner]
        back = np.zeros_like(h)
        for t in range(len(rows) - 1, -1, -1):
            update, reset, new = seen[t]
            back += from_out[t]
            moved = back * update
            back -= moved
            np.subtract(new, before[t], out=d_update[t])
            d_update[t] *= moved
            np.subtract(1, update, out=update)
            d_update[t] *= update
            new *= new
            np.subtract(1, new, out=new)
            np.multiply(moved, new, out=d_new[t])
            d_held = d_new[t] @ outer[2]
            np.multiply(d_held, held[t], out=d_reset[t])
            d_held *= reset
            back += d_held
            np.subtract(1, reset, out=reset)
            d_reset[t] *= reset
            back += d_update[t] @ outer[0]
            back += d_reset[t] @ outer[1]
            back *= kept[t]
        order = np.argsort(given.ravel().astype(np.uint16), kind="stable")
        by_class = given.ravel()[order]
        cuts = np.flatnonzero(np.append(True, by_class[1:] != by_class[:-1]))
        d_input = np.zeros_like(w["input"])
        d_input[by_class[cuts]] = np.concatenate([np.add.reduceat(flat(d).take(order, 0), cuts, axis=0) for d in (d_update, d_reset, d_new)], 1)
        gradient = {
            "input": d_input, "gates": np.concatenate([flat(before).T @ flat(d) for d in (d_update, d_reset)], 1), "state": flat(held).T @ flat(d_new),
            "bias": d_input.sum(0), "out": d_out, "prior": d_prior,
        }
        return gradient, h, rows[-1]

    def score(self, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Natural log probability of the classes of each text ``tokens[starts[i]:starts[i + 1]]``, ended by class 0.
        Texts are laid end to end in streams of like length, which advance together, the longest first."""
        lengths = np.diff(starts)
        if not len(lengths):
            return np.zeros(0)
        # Long and short texts are dealt in turns, forth and back.
        streams = min(STREAMS, len(lengths))
        longest = np.argsort(-lengths, kind="stable")
        turn = np.arange(len(lengths)) % (2 * streams)
        stream = np.minimum(turn, 2 * streams - 1 - turn)
        size = np.bincount(stream, lengths[longest], streams).astype(np.int64)
        place = np.empty(streams, np.int64)
        place[np.argsort(-size, kind="stable")] = np.arange(streams)
        order = longest[np.argsort(place[stream], kind="stable")]
        size = -np.sort(-size)
        laid, begins = gathered(tokens, starts[:-1], lengths, order), ends_of(size)[:-1]
        found = np.empty(len(laid))
        added, inner = self.parts()
        h, last = np.zeros((streams, self.hidden), np.float32), np.zeros(streams, np.int64)
        live = np.searchsorted(-size, -np.arange(size[0]), "left")
        for t, n in enumerate(live.tolist()):
            h, last = h[:n], last[:n]
            h[last == 0] = 0
            h = self.step([part.take(last, 0) for part in added], h, inner)[0]
            at = begins[:n] + t
            last = laid[at]
            logits = self.logits(h)
            right = logits[last, np.arange(n)]
            found[at] = right - np.log(np.exp(logits, out=logits).sum(0))
        out = np.empty(len(order))
        out[order] = np.add.reduceat(found, ends_of(lengths[order])[:-1])
        return out
