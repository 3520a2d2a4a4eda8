"""A character tagger in numpy: a bidirectional LSTM whose scores a linear-chain
CRF turns into the likeliest tag sequence."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_PUNCTUATION = " \n\t.,;:!?'\"()[]{}<>@#$%&*+-=/\\|_~^`"
# Digits share a symbol, as do all letters beyond ASCII and everything else.
DIGIT, OTHER_LETTER, OTHER = 27, 28, 29
SYMBOLS = 30 + len(_PUNCTUATION)
PAD = 0


def _symbols() -> np.ndarray:
    table = np.full(0x3000, OTHER, np.int8)
    table[[i for i in range(128, len(table)) if chr(i).isalpha()]] = OTHER_LETTER
    for i in range(26):
        table[[ord("a") + i, ord("A") + i]] = i + 1
    table[ord("0") : ord("9") + 1] = DIGIT
    for i, c in enumerate(_PUNCTUATION):
        table[ord(c)] = 30 + i
    return table


_TABLE = _symbols()


def encode_characters(text: str) -> np.ndarray:
    """A symbol number for every character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _TABLE[np.where(points < len(_TABLE), points, 0x2FFF)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class CharTagger:
    """Weights of both directions (input, recurrent, bias), output and transitions."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, tags: int, hidden: int, seed: int = 0) -> CharTagger:
        draw = np.random.default_rng(seed)
        w: dict[str, np.ndarray] = {}
        for way in ("ahead", "back"):
            w[f"{way}_in"] = draw.normal(0, 0.3, (SYMBOLS, 4 * hidden))
            w[f"{way}_own"] = draw.normal(0, hidden**-0.5, (hidden, 4 * hidden))
            w[f"{way}_in"][:, hidden : 2 * hidden] += 1  # remember at first
        w |= {"out": draw.normal(0, hidden**-0.5, (2 * hidden, tags)), "out_bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
        return cls({k: v.astype(np.float32) for k, v in w.items()})

    def _run(self, way: str, codes: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, and what learning needs of each step."""
        inputs, own = self.weights[f"{way}_in"], self.weights[f"{way}_own"]
        size, (rows, length) = own.shape[0], codes.shape
        h = c = np.zeros((rows, size), np.float32)
        out, steps = np.empty((rows, length, size), np.float32), []
        for t in range(length) if way == "ahead" else range(length - 1, -1, -1):
            z = inputs[codes[:, t]] + h @ own
            gates, new = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
            i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
            before, c = c, f * c + i * new
            bent = np.tanh(c)
            steps.append((t, h, before, i, f, o, new, bent))
            h = o * bent
            out[:, t] = h
        return out, steps

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        """Tag scores of every character: rows by length by tags."""
        both = np.concatenate([self._run(way, codes)[0] for way in ("ahead", "back")], axis=2)
        return both @ self.weights["out"] + self.weights["out_bias"]

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tags of one sequence (Viterbi)."""
        moves, total, came = self.weights["moves"], scores[0], []
        for own in scores[1:]:
            ways = total[:, None] + moves
            came.append(ways.argmax(axis=0))
            total = ways.max(axis=0) + own
        tags = [int(total.argmax())]
        for own in reversed(came):
            tags.append(int(own[tags[-1]]))
        return np.array(tags[::-1])

    def _crf_gradient(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the negative log-likelihood: by score and by transition."""
        moves, (rows, length, kinds) = self.weights["moves"], scores.shape
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            back[:, t] = _log_sum(moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
        whole = _log_sum(ahead[:, -1], 1)[:, None, None]
        by_score = np.exp(ahead + back - whole)
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None, :] - whole[..., None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        by_score[np.arange(rows)[:, None], np.arange(length), tags] -= 1
        return by_score.astype(scores.dtype), pairs

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        w, runs = self.weights, {way: self._run(way, codes) for way in ("ahead", "back")}
        both = np.concatenate([states for states, _ in runs.values()], axis=2)
        by_score, pairs = self._crf_gradient(both @ w["out"] + w["out_bias"], tags)
        flat = by_score.reshape(-1, by_score.shape[2])
        found = {"out": both.reshape(-1, both.shape[2]).T @ flat, "out_bias": flat.sum(axis=0), "moves": pairs}
        into = by_score @ w["out"].T
        hot = np.eye(SYMBOLS, dtype=np.float32)[codes]
        size = into.shape[2] // 2
        for way, own_part in (("ahead", into[..., :size]), ("back", into[..., size:])):
            own, by_in, by_own = w[f"{way}_own"], np.zeros_like(w[f"{way}_in"]), np.zeros_like(w[f"{way}_own"])
            dh = dc = 0.0
            for t, h, before, i, f, o, new, bent in reversed(runs[way][1]):
                dh = own_part[:, t] + dh
                dc = dh * o * (1 - bent**2) + dc
                dz = np.concatenate((dc * new * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new**2)), axis=1)
                by_in += hot[:, t].T @ dz
                by_own += h.T @ dz
                dh, dc = dz @ own.T, dc * f
            found |= {f"{way}_in": by_in, f"{way}_own": by_own}
        return {k: v / len(codes) for k, v in found.items()}

    def learn(self, codes: np.ndarray, tags: np.ndarray, steps: int, batch: int = 64, rate: float = 0.01, seed: int = 0) -> None:
        """Adam over random batches of labelled windows of equal length."""
        draw = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(codes), batch)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in self._gradients(codes[rows], tags[rows]).items():
                g = np.clip(g, -5, 5)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] -= (pace * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
