"""A small causal self-attention model of token sequences, in numpy.

What may come next is a mixture, over a few topics, of the tokens that usually
follow the one before there. These are plain counts of the whole corpus and
tell all tokens apart. Attention over the tokens so far says what the topic is
likely to be, and that is what is trained. Long
sequences are scored in overlapping windows: each window has its first third as
context and scores the rest, so every token is scored once and never without
context that exists.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

CONTEXT, NEW = 32, 64
SPAN = CONTEXT + NEW
# Windows worked on at a time: what they look at has to fit into a processor's own memory.
BATCH = 32
# Tokens that each topic and each kind of token is taken to have had before any were counted.
SMOOTHING = 50
# How far one step of training goes at first.
RATE = 5e-3
# Before every scored token attention looks back at all positions so far.
VISIBLE = np.ascontiguousarray(np.tri(NEW, SPAN, CONTEXT, dtype=np.float32).T)
# Exponents beyond this make numbers that are slow to work with.
MOST = np.float32(21)
LN2 = np.float32(np.log(2))


def cut_windows(ids: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (n, SPAN) and targets (n, NEW) that cover `ids` once; -1 where there is nothing.

    `first` stands before the sequence.
    """
    blocks = -(-len(ids) // NEW)
    given = np.full(CONTEXT + blocks * NEW, -1, dtype=np.int32)
    given[CONTEXT:CONTEXT + len(ids)] = np.concatenate(([first], ids[:-1]))
    wanted = np.full(blocks * NEW, -1, dtype=np.int32)
    wanted[:len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(given, SPAN)[::NEW], wanted.reshape(-1, NEW)


@dataclass
class TokenCounts:
    """How often the corpus has each token, which tokens start a word, and how tokens are told apart as neighbours.

    The commonest ones are a kind of their own; of the others, those that start
    a word are one kind and the rest another. The very commonest mark topics.
    """

    counts: np.ndarray
    starts: np.ndarray
    kinds: int = 512
    topics: int = 16

    def __post_init__(self) -> None:
        common = np.argsort(-self.counts, kind="stable")
        self.kind = np.where(self.starts, self.kinds - 1, self.kinds - 2).astype(np.int32)
        self.kind[common[:self.kinds - 2]] = np.arange(min(self.kinds - 2, len(common)))
        self.usual = self.counts[common[:self.topics]] / max(self.counts.sum(), 1) + 1e-9

    def pairs(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """The place of each token's kind after that of the one before among all pairs of kinds."""
        return self.kind[before] * self.kinds + self.kind[tokens]

    def topic(self, ids: np.ndarray) -> int:
        """Which of the commonest tokens stands out most in a sequence."""
        kinds = self.kind[ids]
        n = np.bincount(kinds[kinds < self.topics], minlength=self.topics)[:self.topics]
        return int((n * np.log((n + 1e-9) / (len(ids) * self.usual))).argmax())


@dataclass
class AttentionModel:
    weights: dict[str, np.ndarray]
    tokens: TokenCounts
    signs: np.ndarray  # (tokens, topics): what a token tells about the topic
    share: np.ndarray  # (tokens, topics): of each token among its kind
    follows: np.ndarray  # (pairs of kinds, topics): chance of the second kind after the first

    @cached_property
    def _starts(self) -> np.ndarray:
        """(kinds, topics): chance that a word starts after a token of each kind."""
        kinds = self.tokens.kinds
        starting = np.zeros(kinds, np.float32)
        starting[self.tokens.kind[self.tokens.starts]] = 1
        return np.einsum("abk,b->ak", self.follows.reshape(kinds, kinds, -1), starting)

    def _forward(self, known: np.ndarray) -> dict[str, np.ndarray]:
        """What every scored position makes of windows, whose tokens are `known` by (windows, SPAN, width) numbers.

        Positions come last in what is made, so that each step runs along them.
        """
        w = self.weights
        x = known + w["places"]
        across = np.ascontiguousarray(x.transpose(0, 2, 1))
        late = across[:, :, CONTEXT:]
        # Keys and values are left to the positions that look back, which comes to the same.
        q = w["look"].T @ late
        seen = _powers(x @ q)
        seen *= VISIBLE
        # What is seen counts by its part of this sum.
        whole = _sums(seen)
        mixed = across @ seen
        mixed /= whole
        h = w["value"].T @ mixed
        h += late
        hidden = w["in"].T @ h
        hidden += w["in_bias"][:, None]
        np.maximum(hidden, 0, out=hidden)
        topics = w["out"].T @ hidden
        topics += w["direct"].T @ h
        topics += w["bias"][:, None]
        topics = _powers(topics)
        topics /= _sums(topics)
        return {"x": x, "across": across, "q": q, "seen": seen, "whole": whole, "mixed": mixed, "h": h, "hidden": hidden, "topics": topics}

    def _chances(self, given: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The chance of each wanted token after the one before in every topic: (windows, NEW, topics)."""
        chances = np.take(self.follows, self.tokens.pairs(given[:, CONTEXT:], wanted), axis=0)
        chances *= np.take(self.share, wanted, axis=0, mode="clip")
        return chances

    def log_probabilities(self, given: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Natural log probabilities of each wanted token, and of any token there that starts a word; and the topics' shares.

        Both are 0 where none is wanted.
        """
        found, starting = np.zeros(wanted.shape), np.zeros(wanted.shape)
        told = np.zeros((*wanted.shape, self.share.shape[1]), np.float32)
        known = self.signs @ self.weights["signs"]
        for at in range(0, len(given), BATCH):
            before, target = given[at:at + BATCH], wanted[at:at + BATCH]
            told[at:at + BATCH] = self._forward(np.take(known, before, axis=0))["topics"].transpose(0, 2, 1)
            topics = told[at:at + BATCH]
            start = np.take(self._starts, self.tokens.kind[before[:, CONTEXT:]], axis=0)
            for chances, to in ((self._chances(before, target), found), (start, starting)):
                chances *= topics
                to[at:at + BATCH] = np.log(chances @ np.ones(topics.shape[-1], np.float32)) * (target >= 0)
        return found, starting, told

    def _gradients(self, given: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean loss of all wanted tokens, for each of the weights."""
        total, n = {name: np.zeros_like(values) for name, values in self.weights.items()}, max(1, np.count_nonzero(wanted >= 0))
        for at in range(0, len(given), BATCH):
            for name, part in self._summed_gradients(given[at:at + BATCH], wanted[at:at + BATCH]).items():
                total[name] += part / np.float32(n)
        return total

    def _summed_gradients(self, given: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        w, signs = self.weights, np.take(self.signs, given, axis=0)
        f = self._forward(signs @ w["signs"])
        x, across, h, hidden, topics = (f[name] for name in ("x", "across", "h", "hidden", "topics"))
        chances = np.ascontiguousarray(self._chances(given, wanted).transpose(0, 2, 1))
        # Every wanted token counts alike, others not at all.
        counted = LN2 * (wanted >= 0)[:, None]
        chances *= counted / _sums(chances * topics)
        d = counted - chances
        d *= topics

        def along(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return (a @ b.transpose(0, 2, 1)).sum(0)

        g = {"out": along(hidden, d), "direct": along(h, d), "bias": d.sum((0, 2))}
        d_hidden = w["out"] @ d
        d_hidden *= hidden > 0
        g |= {"in": along(h, d_hidden), "in_bias": d_hidden.sum((0, 2))}
        d_h = w["direct"] @ d
        d_h += w["in"] @ d_hidden
        g["value"] = along(f["mixed"], d_h)
        d_mixed = w["value"] @ d_h
        # What all that is seen has in common is taken off where positions come together, not from each pair.
        common = _sums(f["mixed"] * d_mixed)
        d_mixed /= f["whole"]
        d_scores = x @ d_mixed
        d_scores *= f["seen"]
        d_q = across @ d_scores
        d_q -= common * f["mixed"]
        d_q *= LN2
        g["look"] = along(across[:, :, CONTEXT:], d_q)
        q = f["q"] * LN2
        d_x = d_scores @ np.ascontiguousarray(q.transpose(0, 2, 1))
        q *= common / f["whole"]
        d_x += f["seen"] @ np.ascontiguousarray((d_mixed - q).transpose(0, 2, 1))
        d_h += w["look"] @ d_q
        d_x[:, CONTEXT:] += d_h.transpose(0, 2, 1)
        return g | {"places": d_x.sum(0), "signs": signs.reshape(-1, signs.shape[-1]).T @ d_x.reshape(-1, d_x.shape[-1])}


def _powers(exponents: np.ndarray) -> np.ndarray:
    """2 to the `exponents`, in their place; those beyond `MOST` count as that."""
    if exponents.max() > MOST or exponents.min() < -MOST:
        np.clip(exponents, -MOST, MOST, out=exponents)
    return np.exp2(exponents, out=exponents)


def _sums(numbers: np.ndarray) -> np.ndarray:
    """Sums for each position, which come last."""
    return np.ones((1, numbers.shape[1]), numbers.dtype) @ numbers


def untrained(tokens: TokenCounts, company: np.ndarray, followers: np.ndarray, width: int = 16, seed: int = 7) -> AttentionModel:
    """A model that knows the counts but has seen no windows.

    `company` holds how often each token stands in sequences of each topic,
    `followers` how often each pair of kinds does.
    """
    usual = ((tokens.counts + 0.5) / (tokens.counts + 0.5).sum())[:, None]
    company = company.reshape(-1, tokens.topics)
    by_topic = (company + SMOOTHING * usual) / (company.sum(0) + SMOOTHING)
    signs = np.clip(np.log(by_topic / usual), -4, 4)
    per_kind = np.zeros((tokens.kinds, tokens.topics)) + 1e-30
    np.add.at(per_kind, tokens.kind, by_topic)
    # Rare followers are judged by all topics, and what was never seen by how common it is.
    followers = followers.reshape(tokens.kinds, tokens.kinds, tokens.topics)
    overall = followers.sum(2)
    overall = (overall + SMOOTHING * per_kind.mean(1)) / (overall.sum(1, keepdims=True) + SMOOTHING)
    follows = (followers + SMOOTHING * overall[..., None]) / (followers.sum(1, keepdims=True) + SMOOTHING)
    rng = np.random.default_rng(seed)

    def start(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    n = tokens.topics
    return AttentionModel({
        "signs": start(n, width), "places": start(SPAN, width) * np.float32(0.1),
        "look": start(width, width) * np.float32(0.1), "value": start(width, width),
        "in": start(width, 2 * width), "in_bias": np.zeros(2 * width, np.float32), "out": start(2 * width, n) * np.float32(0.1),
        "direct": start(width, n) * np.float32(0.1), "bias": np.zeros(n, np.float32),
    }, tokens, np.append(signs, np.zeros((1, n)), axis=0).astype(np.float32), (by_topic / per_kind[tokens.kind]).astype(np.float32), follows.reshape(-1, n).astype(np.float32))


class Adam:
    """Fits the weights of a model to one batch of windows after another."""

    def __init__(self, model: AttentionModel) -> None:
        self.model, self.steps = model, 0
        self.first = {k: np.zeros_like(v) for k, v in model.weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in model.weights.items()}

    def step(self, given: np.ndarray, wanted: np.ndarray, rate: float) -> None:
        self.steps += 1
        slower = np.float32(rate * min(1, self.steps / 20))
        for name, g in self.model._gradients(given, wanted).items():
            self.first[name] = np.float32(0.9) * self.first[name] + np.float32(0.1) * g
            self.second[name] = np.float32(0.98) * self.second[name] + np.float32(0.02) * g * g
            self.model.weights[name] -= slower * self.first[name] / np.float32(1 - 0.9**self.steps) / (
                np.sqrt(self.second[name] / np.float32(1 - 0.98**self.steps)) + np.float32(1e-8))
