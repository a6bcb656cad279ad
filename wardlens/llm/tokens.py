"""Tokenizer files, and the token ids of whole texts."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa

#: How a byte-level tokenizer splits a text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; the default is byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    spec = json.loads(content)
    step, added = spec["pre_tokenizer"] or {}, spec["added_tokens"]
    plain = all(not (t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"]) for t in added)
    if step.get("type") != "ByteLevel" or step["add_prefix_space"] or not step["use_regex"] or spec["normalizer"] or not added or not plain:
        raise ValueError("only byte-level tokenizers with a special token and without a normalizer or prefix space are supported")
    return content


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable Latin-1
    characters are their own byte, and the other bytes in order are the letters from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(plain))
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=1)
def fast_encoder(content: str) -> Callable[[str | None], bytes]:
    """A function from a text to its ids, as little-endian unsigned 32-bit numbers.

    The vocabulary is run by tiktoken, which needs the ids in the order of their merges. Special
    tokens written in a text become their own ids, and null counts as empty.
    """
    import tiktoken

    spec, letters = json.loads(content), byte_letters()
    vocabulary = spec["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids must follow the order of its merges")
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    encoding = tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes()


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of ``rows`` rows, so that a task holds the ids of few texts at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def texts_of(column: pa.Array) -> Iterator[str | None]:
    """The column's texts one by one, so that only one is held as a Python string."""
    return (value.as_py() for value in column)
