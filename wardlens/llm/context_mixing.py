"""Predict the next word of texts: hashed-context predictors of yes-or-no questions, mixed while reading.

Each word answers a few questions in turn: is it the word that followed the last three words
elsewhere? The last two? The last one? Did the text have it already? The first yes settles the
word. Every answer is a bit with a probability, so together they give the word's probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: How many words before the predicted one each context holds.
ORDERS = (3, 2, 1)
#: Answers after which counts and weights are updated.
BLOCK = 1 << 15
#: Answers read before the first text is scored, so that the first texts don't meet an untrained mixer.
WARM_UP = 1 << 18
#: Steps of the final refinement over the mixed prediction, from -LIMIT to LIMIT.
STEPS, LIMIT = 33, 12.0
HASH_BITS = 12
_A = np.uint64(0x9E3779B97F4A7C15)


def _level(n: np.ndarray, edges: list[int]) -> np.ndarray:
    return np.searchsorted(edges, n, side="right").astype(np.int32)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sorted_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places in the order of their keys, keys in that order); equal keys stay in reading order.

    Only as many high bits of a key count as leave room for its place: sorting both as one number is
    several times faster than sorting places by key.
    """
    bits = np.uint64(len(keys).bit_length())
    both = np.sort(keys >> bits << bits | np.arange(len(keys), dtype=np.uint64))
    return (both & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), both >> bits


def _last(marks: np.ndarray) -> np.ndarray:
    """For each place, the last marked place up to it, or -1."""
    return np.maximum.accumulate(np.where(marks, np.arange(len(marks)), -1))


def _next(marks: np.ndarray) -> np.ndarray:
    """For each place and the end, the first marked place from it on, or the end."""
    n = len(marks)
    return np.append(np.minimum.accumulate(np.where(marks, np.arange(n), n)[::-1])[::-1], n)


def contexts(words: np.ndarray, at: np.ndarray) -> dict[int, np.ndarray]:
    """The hash of the 1, 2 and 3 words before each place; ``at`` is the place within the text."""
    seen, out = np.zeros(len(words), np.uint64), {}
    for back in range(1, max(ORDERS) + 1):
        before = np.zeros(len(words), np.uint64)
        before[back:] = np.where(at[back:] >= back, words[:-back] + 1, 0)
        seen = (seen + before + np.uint64(1)) * _A
        seen ^= seen >> np.uint64(29)
        out[back] = seen
    return out


def followers(context: np.ndarray, words: np.ndarray, text: np.ndarray, taught: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(expected word, how sure) of each place: what followed the same context elsewhere; -1 and 0 if nothing did.

    Elsewhere means earlier in the same text, or anywhere in another text that is ``taught``.
    """
    order, context = _sorted_places(context)
    text, taught, following = text[order], taught[order], words[order]
    begins = np.append(True, context[1:] != context[:-1])
    own_begins = begins | np.append(True, text[1:] != text[:-1])
    begin, own_begin, ends, own_ends = _last(begins), _last(own_begins), _next(begins)[1:], _next(own_begins)[1:]
    at = np.arange(len(order))
    before = np.where(at > own_begin, at - 1, np.append(_last(taught), -1)[own_begin - 1])
    after = _next(taught)[own_ends]
    has_before, has_after = before >= begin, after < ends
    earlier, later = following[np.maximum(before, 0)], following[np.minimum(after, len(order) - 1)]
    expected = np.where(has_before, earlier, np.where(has_after, later, -1))
    sure = np.where(has_before & has_after, 2 + (earlier == later), (has_before | has_after).astype(np.int64))
    sure = np.where(sure > 0, sure * 4 + _level(ends - begin, [3, 5, 17]), 0)
    out = np.empty((2, len(order)), np.int64)
    out[:, order] = expected, sure
    return out[0], out[1]


def earlier_uses(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each place, how often its word came before it in the text."""
    order, own = _sorted_places(words.astype(np.uint64) << np.uint64(len(words).bit_length()))
    own_text = text[order]
    begins = np.append(True, (own[1:] != own[:-1]) | (own_text[1:] != own_text[:-1]))
    uses = np.empty(len(words), np.int64)
    uses[order] = np.arange(len(words)) - _last(begins)
    return uses


@dataclass
class Questions:
    """All questions in reading order: the word's place, the answer, each predictor's slot, and the gate."""

    place: np.ndarray
    answer: np.ndarray
    slots: np.ndarray
    gate: np.ndarray


#: Slots of each predictor, and gates: four questions, each with seven lengths of the run of right guesses.
SLOTS = [4 * 16 * 16, 4 * 7 * 16, 4 << HASH_BITS, 4 << HASH_BITS]
GATES = 4 * 7


def questions(words: np.ndarray, text: np.ndarray, at: np.ndarray, taught: np.ndarray, uses: np.ndarray) -> Questions:
    """The questions that every word answers until its first yes."""
    guesses = [followers(context, words, text, taught) for order, context in sorted(contexts(words, at).items(), reverse=True)]
    best = guesses[0][0]
    for expected, _ in guesses[1:]:
        best = np.where(best < 0, expected, best)
    wrong = _last((best != words) | (at == 0))
    run = np.where(at > 0, np.arange(len(words)) - 1 - np.append(0, wrong[:-1]), 0)
    run = _level(run, [1, 2, 4, 8, 16, 32])
    short = lambda x: ((x.astype(np.uint64) + np.uint64(2)) * _A >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    before = short(np.where(at > 0, np.append(0, words[:-1]), -1))

    open_, parts = np.ones(len(words), bool), []
    for n in range(len(ORDERS) + 1):
        if n < len(ORDERS):
            expected, sure = guesses[n]
            asked = open_ & (sure > 0)
            for earlier, _ in guesses[:n]:
                asked &= earlier != expected
            yes, support = words == expected, guesses[n + 1][1] * (guesses[n + 1][0] == expected) if n + 1 < len(ORDERS) else np.zeros_like(sure)
            own = short(expected)
        else:
            asked, yes, sure, support, own = open_ & (at > 0), uses > 0, _level(at, [2, 4, 8, 16, 32, 64, 128, 256, 512, 1024]), guesses[-1][1], before
        places = np.flatnonzero(asked)
        slots = [(n * 16 + sure) * 16 + support, (n * 7 + run) * 16 + sure, (n << HASH_BITS) + own, (n << HASH_BITS) + before]
        parts.append((places, yes[places], np.stack([s[places] for s in slots]), n * 7 + run[places]))
        open_ &= ~(asked & yes)
    place, answer, slots, gate = (np.concatenate(p, -1) for p in zip(*parts))
    order = np.argsort(place, kind="stable")
    return Questions(place[order], answer[order].astype(float), slots[:, order], gate[order])


class ContextMixer:
    """Combines the predictors' log odds by weights that a gate selects, then refines the result by how
    often such a prediction came true. Both are learned online, from one block of answers to the next."""

    def __init__(self) -> None:
        self.counts = [np.full((size, 2), 0.4) for size in SLOTS]
        self.weights = np.full((GATES, len(SLOTS)), 1 / len(SLOTS))
        self.refined = np.full((GATES * STEPS, 2), 0.0)
        self.refined[:, 1] = np.tile(_squash(np.linspace(-LIMIT, LIMIT, STEPS)), GATES) * 20
        self.refined[:, 0] = 20 - self.refined[:, 1]

    def read(self, asked: Questions, taught: np.ndarray, end: int | None = None) -> np.ndarray:
        """The chance of a yes for the questions up to ``end``; the mixer learns from those that are ``taught``."""
        end, chances = len(asked.place) if end is None else min(end, len(asked.place)), []
        for start in range(0, end, BLOCK):
            part = slice(start, min(start + BLOCK, end))
            answer, slots, gate, learn = asked.answer[part], asked.slots[:, part], asked.gate[part], taught[part].astype(float)
            odds = np.stack([np.log(c[s, 1] / c[s, 0]) for c, s in zip(self.counts, slots)])
            mixed = np.clip((odds * self.weights[gate].T).sum(0), -LIMIT + 0.01, LIMIT - 0.01)
            cell = gate * STEPS + np.rint((mixed + LIMIT) / (2 * LIMIT) * (STEPS - 1)).astype(np.int64)
            first, seen = _squash(mixed), self.refined[cell]
            chances.append((first + seen[:, 1] / seen.sum(1)) / 2)

            error, doubt = (answer - first) * learn, first * (1 - first) * np.abs(odds).sum(0) * learn
            for n, column in enumerate(odds):
                change, bend = np.bincount(gate, error * column, GATES), np.bincount(gate, doubt * np.abs(column), GATES)
                self.weights[:, n] += change / (bend + 50)
            for table, places in [*zip(self.counts, slots), (self.refined, cell)]:
                for bit, weight in enumerate([(1 - answer) * learn, answer * learn]):
                    table[:, bit] += np.bincount(places, weight, len(table))
        return np.concatenate(chances) if chances else np.zeros(0)


def mix(words: np.ndarray, text: np.ndarray, at: np.ndarray, taught: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(natural log of each word's probability, whether it still lacks the word's own probability).

    ``words`` numbers the words of one text after the other, ``text`` is the text of each, ``at`` its
    place there, and ``taught`` whether its text may be learned from. A word that no question
    settled lacks the probability that it has on its own.
    """
    uses = earlier_uses(words, text)
    asked = questions(words, text, at, taught, uses)
    mixer, learn = ContextMixer(), taught[asked.place]
    mixer.read(asked, learn, WARM_UP)
    chance = mixer.read(asked, learn)
    yes = asked.answer > 0
    log = np.bincount(asked.place, np.log(np.where(yes, chance, 1 - chance)), len(words))
    settled = np.zeros(len(words), bool)
    settled[asked.place[yes]] = True
    # The last question leaves open which of the text's earlier words it is.
    repeated = asked.place[yes & (asked.gate >= 7 * len(ORDERS))]
    log[repeated] += np.log(uses[repeated] / at[repeated])
    return log, ~settled
