"""A character tagger in numpy: bidirectional LSTM with CRF transitions.

Gates and cell outputs are piecewise linear, which costs a fraction of the
exponentials and trains as well on texts this regular.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8
EDGE = 0  # the class of places outside the text; it clears the state
PLAIN = 0x180  # letters up to here have a class of their own kind
WINDOW, MARGIN = 512, 32


def _classes() -> np.ndarray:
    table = np.full(PLAIN + 1, 98, np.int16)  # any other character
    table[32:127] = np.arange(1, 96)
    table[[9, 10, 13]] = 96
    table[[i for i in range(0xC0, PLAIN) if chr(i).isalpha()]] = 97
    return table


CLASSES, N_CLASSES = _classes(), 99


def character_classes(text: str) -> np.ndarray:
    return CLASSES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), PLAIN)]


class SpanTagger:
    """Tags each character 0 (nothing) to ``kinds``."""

    def __init__(self, kinds: int, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.tags = kinds + 1
        into = draw.normal(0, 0.3, (2, N_CLASSES, 4 * HIDDEN))
        into[:, :, : 3 * HIDDEN] += 0.5
        self.weights = {
            "into": into,
            "back": draw.normal(0, 0.2, (2, 4 * HIDDEN, HIDDEN)),
            "out": draw.normal(0, 0.3, (2, self.tags, HIDDEN)),
            "bias": np.zeros((self.tags, 1)),
            "steps": np.zeros((self.tags, self.tags)),
        }
        self._clean()

    def _clean(self) -> None:
        """Single precision, and an edge that closes all gates."""
        self.weights = {name: own.astype(np.float32) for name, own in self.weights.items()}
        self.weights["into"][:, EDGE] = -1e6

    def _run(self, classes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Scores [time, tag, window] of windows [time, window], both directions at once."""
        into, back, out = (self.weights[name] for name in ("into", "back", "out"))
        length, n = classes.shape
        scores = np.repeat(self.weights["bias"][None], length, 0) + np.zeros((1, 1, n), np.float32)
        state, cell = np.zeros((2, HIDDEN, n), np.float32), np.zeros((2, HIDDEN, n), np.float32)
        three = 3 * HIDDEN
        for t in range(length):
            gates = np.matmul(back, state)
            gates[0] += into[0].take(classes[t], 0).T
            gates[1] += into[1].take(classes[-1 - t], 0).T
            raw = gates.copy() if keep is not None else None
            np.clip(gates[:, :three], 0, 1, out=gates[:, :three])
            np.clip(gates[:, three:], -1, 1, out=gates[:, three:])
            before, last = state, cell
            cell = gates[:, HIDDEN : 2 * HIDDEN] * last
            cell += gates[:, :HIDDEN] * gates[:, three:]
            state = np.clip(cell, -1, 1)
            state *= gates[:, 2 * HIDDEN : three]
            own = np.matmul(out, state)
            scores[t] += own[0]
            scores[-1 - t] += own[1]
            if keep is not None:
                keep.append((raw, gates, before, last, cell, state))
        scores[:, 0][classes == EDGE] += 1e4
        return scores

    def _gradients(self, classes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags and its gradients."""
        keep: list = []
        scores = self._run(classes, keep)
        length, n = classes.shape
        step = np.exp(self.weights["steps"])
        local = np.exp(scores - scores.max(1, keepdims=True))
        ahead, behind, sizes = np.empty_like(local), np.ones_like(local), np.empty((length, n))
        for t in range(length):
            ahead[t] = local[t] * (step.T @ ahead[t - 1] if t else 1)
            sizes[t] = ahead[t].sum(0)
            ahead[t] /= sizes[t]
        for t in reversed(range(length - 1)):
            behind[t] = step @ (local[t + 1] * behind[t + 1]) / sizes[t + 1]
        given = np.eye(self.tags, dtype=np.float32)[tags].transpose(0, 2, 1)
        off = (ahead * behind - given) / n
        pairs = np.einsum("tan,tbn->ab", ahead[:-1], local[1:] * behind[1:] / sizes[1:, None]) * step
        pairs -= np.einsum("tan,tbn->ab", given[:-1], given[1:])
        chosen = (scores * given).sum() + (self.weights["steps"] * np.einsum("tan,tbn->ab", given[:-1], given[1:])).sum()
        loss = (np.log(sizes).sum() + scores.max(1).sum() - chosen) / n

        back, out, three = self.weights["back"], self.weights["out"], 3 * HIDDEN
        found = {"bias": off.sum((0, 2))[:, None], "steps": pairs / n, "out": np.zeros_like(out), "back": np.zeros_like(back)}
        later, cells = np.zeros((2, HIDDEN, n), np.float32), np.zeros((2, HIDDEN, n), np.float32)
        through = np.empty((length, 2, 4 * HIDDEN, n), np.float32)
        for t in reversed(range(length)):
            raw, gates, before, last, cell, state = keep[t]
            error = np.stack([off[t], off[-1 - t]])
            found["out"] += np.matmul(error, state.transpose(0, 2, 1))
            own = np.matmul(out.transpose(0, 2, 1), error) + later
            cells = cells + own * gates[:, 2 * HIDDEN : three] * (np.abs(cell) < 1)
            change = through[t]
            change[:, :HIDDEN] = cells * gates[:, three:]
            change[:, HIDDEN : 2 * HIDDEN] = cells * last
            change[:, 2 * HIDDEN : three] = own * np.clip(cell, -1, 1)
            change[:, three:] = cells * gates[:, :HIDDEN]
            change *= np.where(raw == gates, np.float32(1), np.float32(0.02))  # a closed gate can open again
            found["back"] += np.matmul(change, before.transpose(0, 2, 1))
            later = np.matmul(back.transpose(0, 2, 1), change)
            cells = cells * gates[:, HIDDEN : 2 * HIDDEN]
        seen = np.eye(N_CLASSES, dtype=np.float32)
        both = classes.reshape(-1), classes[::-1].reshape(-1)
        found["into"] = np.stack(
            [seen[own].T @ through[:, i].transpose(0, 2, 1).reshape(-1, 4 * HIDDEN) for i, own in enumerate(both)]
        )
        found["into"][:, EDGE] = 0
        return float(loss), found

    def train(self, classes: np.ndarray, tags: np.ndarray, steps: int = 500, batch: int = 128, seed: int = 0) -> float:
        """Adam over random batches of windows [window, time]; returns the last mean loss."""
        draw, loss = np.random.default_rng(seed), 0.0
        means = {name: np.zeros_like(own) for name, own in self.weights.items()}
        squares = {name: np.zeros_like(own) for name, own in self.weights.items()}
        for turn in range(1, steps + 1):
            chosen = draw.integers(0, len(classes), batch)
            now, found = self._gradients(classes[chosen].T, tags[chosen].T)
            loss = now if turn == 1 else 0.95 * loss + 0.05 * now
            size = np.sqrt(sum(float((own**2).sum()) for own in found.values()))
            rate = 0.03 * min(1, 2 * (1 - turn / (steps + 1)))
            for name, own in found.items():
                own = own * min(1, 5 / (size + 1e-9))
                means[name] = 0.9 * means[name] + 0.1 * own
                squares[name] = 0.99 * squares[name] + 0.01 * own**2
                mean, square = means[name] / (1 - 0.9**turn), squares[name] / (1 - 0.99**turn)
                self.weights[name] = self.weights[name] - rate * mean / (np.sqrt(square) + 1e-6)
            self._clean()
        return loss

    def _decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequences [time, window]."""
        steps, length, n = self.weights["steps"], len(scores), scores.shape[2]
        result = np.zeros((length, n), np.int8)
        # A stay away from tag 0 gains at most this; where no stretch gains, tag 0 throughout is best.
        inner = steps[1:, 1:].max() - steps[0, 0]
        outer = steps[0, 1:].max() + steps[1:, 0].max() - 2 * steps[0, 0] - inner
        outer = max(outer, steps[0, 1:].max() - steps[0, 0] - inner, steps[1:, 0].max() - steps[0, 0] - inner, -inner)
        gain = scores[:, 1:].max(1) - scores[:, 0] + inner
        run = best = np.full(n, -1e9, np.float32)
        for own in gain:
            run = np.maximum(run, 0) + own
            best = np.maximum(best, run)
        wanted = np.flatnonzero(best + outer > 0)
        if len(wanted):
            scores = scores[:, :, wanted]
            ways, total = np.empty((length, self.tags, len(wanted)), np.int8), scores[0]
            for t in range(1, length):
                options = total[:, None] + steps[:, :, None]
                ways[t] = options.argmax(0)
                total = options.max(0) + scores[t]
            at, every = total.argmax(0), np.arange(len(wanted))
            for t in reversed(range(length)):
                result[t, wanted] = at
                at = ways[t, at, every] if t else at
        return result

    def tag(self, texts: list[str], windows: int = 1024) -> list[np.ndarray]:
        """The tags of every character of whole texts.

        Texts are cut into windows that overlap by twice ``MARGIN``; each place
        takes its tag from the window that sees more around it, so spans join
        across cuts. A text's tags depend on that text alone.
        """
        step = WINDOW - 2 * MARGIN
        classes = [character_classes(text) for text in texts]
        counts = [-(-len(own) // step) for own in classes]
        place = np.zeros((sum(counts), WINDOW), np.int16)
        at = 0
        for own, count in zip(classes, counts, strict=True):
            padded = np.zeros(count * step + 2 * MARGIN, np.int16)
            padded[MARGIN : MARGIN + len(own)] = own
            place[at : at + count] = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step] if count else 0
            at += count
        found = np.empty((len(place), step), np.int8)
        for start in range(0, len(place), windows):
            own = np.ascontiguousarray(place[start : start + windows].T)
            found[start : start + windows] = self._decode(self._run(own))[MARGIN:-MARGIN].T
        ends = np.cumsum([0, *counts])
        return [found[a:b].reshape(-1)[: len(own)] for a, b, own in zip(ends, ends[1:], classes, strict=False)]
