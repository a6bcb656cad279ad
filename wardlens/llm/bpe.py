"""Byte-pair encoding over a prefix tree of distinct words, and decoding."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.tokens import byte_letters, small_batches, texts_of, tokenizer_json

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
#: One word of Latin letters with the space before it: a single word for the tokenizer too.
WORD = re.compile(rf" ?[{LATIN}]+(?!\w)")
#: Parts of a text that a byte-level tokenizer encodes alike alone and in place: such a word; other
#: characters up to a space; a single line break or tab between words; several spaces, without the
#: last one if it belongs to the next word.
PART = re.compile(rf"{WORD.pattern}| ?[^{SPACE}]+|(?<![{SPACE}])[\t\n](?=[^{SPACE}])|[{SPACE}]+(?= [^{SPACE}])|[{SPACE}]+[^{SPACE}]*")
#: A worker remembers the ids of this many parts, and those of the same number that it met before.
REMEMBERED_PARTS = 200_000
#: Characters of texts that are encoded together; bounds the lists of parts in memory.
CHARS_AT_ONCE = 1 << 21
#: Token pairs whose answer a worker remembers; it starts anew when they are more.
REMEMBERED_PAIRS = 200_000


class PrefixBpe:
    """Encodes words so that shared prefixes are encoded once.

    The state of a prefix is the last token of its encoding. It is the one vocabulary entry that
    ends the prefix and that byte-pair merging keeps apart from the state before it. So a word's
    states follow letter by letter from those of its prefix, and the tokens are read off backwards.
    """

    def __init__(self, content: str):
        model = json.loads(content)["model"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ids = {token: np.uint32(i).tobytes() for token, i in model["vocab"].items()}
        self.rank = {pair: n for n, pair in enumerate(pairs)}
        self.halves = {a + b: (a, b) for a, b in reversed(pairs)}
        self.longest = max(map(len, self.ids), default=1)
        self.apart: dict[tuple[str, str], bool] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The parts that stand at one end of ``token`` while it is merged, each with the rank of the merge that ends it."""
        out, until = [(token, inf)], inf
        while token in self.halves:
            until, token = self.rank[self.halves[token]], self.halves[token][side]
            out.append((token, until))
        return out

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves the border between two neighbouring tokens as it is.

        A merge across the border happens if it ranks before the merges that use up its two parts.
        Of equal merges the left one comes first.
        """
        found = self.apart.get((left, right))
        if found is None:
            if len(self.apart) > REMEMBERED_PAIRS:
                self.apart.clear()
            rights = self._edge(right, 0)
            found = not any(self.rank.get((a, b), inf) < a_until and self.rank.get((a, b), inf) <= b_until for a, a_until in self._edge(left, 1) for b, b_until in rights if (a, b) in self.rank)
            self.apart[left, right] = found
        return found

    def _last_token(self, word: str, end: int, states: list[str]) -> str:
        """The state of ``word[:end]``. Only one entry fits, so the likeliest can be tried first:
        the last token grown by a letter, then short ones."""
        ids, apart, stays_apart = self.ids, self.apart, self.stays_apart
        grown = end - 1 - len(states[end - 1])
        for start in (grown, *range(end - 1, grown, -1), *range(grown - 1, max(-1, end - 1 - self.longest), -1)):
            token = word[start:end]
            if token in ids:
                if start == 0:
                    return token
                left = states[start]
                fits = apart.get((left, token))
                if stays_apart(left, token) if fits is None else fits:
                    return token
        raise ValueError(f"the vocabulary has no entry for {word[end - 1]!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each word. Sorted words are the prefix tree in depth-first order: ``states``
        holds the path from the root, and each word goes back to where it leaves the last one."""
        out, path, states = {}, "", [""]
        for word in sorted(words):
            shared = len(commonprefix((path, word))) if path[:1] == word[:1] else 0
            del states[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                states.append(self._last_token(word, end, states))
            path, tokens, end = word, [], len(word)
            while end:
                tokens.append(self.ids[states[end]])
                end -= len(states[end])
            out[word] = b"".join(reversed(tokens))
        return out


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    The words of many texts are encoded together by ``PrefixBpe``, each distinct one once, and the
    ids of text parts are remembered. Special tokens written in a text become their own ids.
    """

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        added = {t["content"]: t["id"] for t in json.loads(content)["added_tokens"]}
        self.special = {text: np.uint32(i).tobytes() for text, i in added.items()}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.split_words = Tokenizer.from_str(content).pre_tokenizer.pre_tokenize_str
        self.bpe = PrefixBpe(content)
        self.known: dict[str, bytes] = dict(self.special)
        self.before: dict[str, bytes] = {}

    def _words(self, part: str) -> list[str]:
        if WORD.fullmatch(part):
            return [part.encode().decode("latin-1").translate(self.letters)]
        return [word for word, _ in self.split_words(part)]

    def _parts(self, text: str) -> list[str]:
        if not self.split.search(text):
            return PART.findall(text)
        out = []
        for piece in self.split.split(text):
            out += [piece] if piece in self.special else PART.findall(piece)
        return out

    def _learn(self, group: list[list[str]]) -> None:
        """Remember the ids of all parts of a group of texts."""
        if len(self.known) > REMEMBERED_PARTS:
            self.before, self.known = self.known, dict(self.special)
        missing = set().union(*group).difference(self.known)
        self.known.update((part, self.before[part]) for part in missing & self.before.keys())
        words = {part: self._words(part) for part in missing - self.before.keys()}
        ids = self.bpe.encode_words(set().union(*words.values()))
        self.known.update((part, b"".join(map(ids.__getitem__, own))) for part, own in words.items())

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; null counts as empty."""
        group, size = [], 0
        for text in texts:
            group.append(self._parts(text or ""))
            size += len(text or "")
            if size >= CHARS_AT_ONCE:
                yield from self._ids(group)
                group, size = [], 0
        yield from self._ids(group)

    def _ids(self, group: list[list[str]]) -> Iterator[bytes]:
        self._learn(group)
        return (b"".join(map(self.known.__getitem__, parts)) for parts in group)


@lru_cache(maxsize=1)
def prefix_encoder(content: str) -> TextEncoder:
    """The encoder of a tokenizer file. A worker keeps it from task to task."""
    return TextEncoder(content)


class Decoder:
    """Turns ids back into text; bytes that are no valid UTF-8 become U+FFFD."""

    def __init__(self, content: str):
        spec, letters = json.loads(content), byte_letters()
        vocabulary = spec["model"]["vocab"]
        self.pieces = {i: bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode() for token, i in vocabulary.items()}
        self.pieces |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """(doc_id, ids) of every row: ids as little-endian unsigned 32-bit numbers, equal to those of
    the tokenizers library without added special tokens. A null text counts as empty and has no ids.
    ``tokenizer`` is the path of the tokenizer file, read once where the job is started."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = prefix_encoder(shared.value)
        for batch in small_batches(batches):
            ids = pa.array(encoder.encode(texts_of(batch["text"])), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    return rows.mapInArrow(run, rows.select("doc_id", F.lit(b"").alias("ids")).schema)


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, ids, text) for rows of (doc_id, ids)."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            texts = pa.array((decoder.decode(ids.as_py() or b"") for ids in batch["ids"]), pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], texts], ["doc_id", "ids", "text"])

    return encoded.mapInArrow(run, encoded.select("doc_id", "ids", F.lit("").alias("text")).schema)
