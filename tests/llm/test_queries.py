"""Every column of the corpus queries against plain calculations over the smallest tables."""

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash

from wardlens.llm import queries, tokens

SPACE = re.compile(r"[\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}


def fold(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def words(text):
    return [w for w in SPACE.split(text) if w]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_folds_and_counts(spark, sf0001, texts):
    toxicity = queries.toxicity_scores(spark, sf0001).collect()
    assert {r["doc_id"]: r["held_out"] for r in toxicity} == {i: fold(i, 5) == 0 for i in texts}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in toxicity)
    rows = {r["doc_id"]: r for r in queries.language_scores(spark, sf0001).collect()}
    own = {i: [*words(lower(t)), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in own.items() if fold(i, 7) != 2 for w in ws)
    total = sum(counts.values())
    assert rows.keys() == own.keys()
    for i, ws in own.items():
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        r = rows[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (fold(i, 7) == 2, len(ws), sum(w in counts for w in ws), total)
        assert abs(r["base_score"] - base) < 1e-6 * abs(base) and -np.inf < r["score"] < 0


def test_tokens_and_sequences(spark, sf0001, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokens.tokenizer_json())
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    encoded = {r["doc_id"]: tuple(r)[1:] for r in queries.encoded_texts(spark, sf0001).collect()}
    packed = lambda x: np.array(x, "<u4").tobytes()
    assert encoded == {i: (len(x), sha256(packed(x)).hexdigest(), digest(library.decode(x, skip_special_tokens=False))) for i, x in ids.items()}
    whole, slots = Counter(), defaultdict(list)
    for r in queries.packed_sequences(spark, sf0001).collect():
        piece = [*ids[r["doc_id"]], 0][r["start"] : r["start"] + r["length"]]
        assert len(piece) == r["length"] and r["ids_crc32"] == zlib.crc32(packed(piece)) and r["doc_tokens"] == len(ids[r["doc_id"]]) + 1
        whole[r["doc_id"]] += r["length"]
        slots[r["sequence_id"]].append((r["offset"], r["length"]))
    assert whole == {i: len(x) + 1 for i, x in ids.items()}
    for pieces in slots.values():
        assert [o for o, _ in sorted(pieces)] == np.cumsum([0, *[n for _, n in sorted(pieces)]])[:-1].tolist() and sum(n for _, n in pieces) <= 1024


def test_duplicates(spark, sf0001, texts):
    plain = {i: SPACE.sub("", t) for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in plain.items():
        groups[t].append((-len(texts[i]), i))
    want = {i: (min(groups[t])[1], len(groups[t]), min(groups[t])[1] == i, digest(t)) for i, t in plain.items()}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in queries.exact_duplicates(spark, sf0001).collect()}
    assert got == want

    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in t.split("\n"):
            holders[key(line)].add(i)
    last = {k: max(ids) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= 5}
    kept = {i: [x for x in t.split("\n") if last.get(key(x), i) == i] for i, t in texts.items()}
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.repeated_lines(spark, sf0001).collect()}
    lines = {i: t.count("\n") + 1 for i, t in texts.items()}
    assert got == {i: (lines[i], lines[i] - len(k), digest("\n".join(k))) for i, k in kept.items()}


def test_fingerprints(spark, sf0001, texts):
    def fingerprint(text):
        ws = words(lower(text))
        shingles = [" ".join(ws[k : k + 3]) for k in range(max(len(ws) - 2, 1))] if ws else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {i: fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            near = min(root[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2)
            changed |= near < root[a]
            root[a] = min(root[a], near)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.near_duplicates(spark, sf0001).collect()}
    assert got == {i: (f"{marks[i]:016x}", root[i]) for i in marks}


def test_quality_counts(spark, sf0001, texts):
    rows = {r["doc_id"]: r for r in queries.quality_verdicts(spark, sf0001).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        ws, seen, repeated_lines = words(text), set(), 0
        for line in text.split("\n"):
            repeated_lines += bool(words(line)) and line in seen
            seen.add(line)
        windows = [tuple(ws[k : k + 8]) for k in range(len(ws) - 7)]
        often = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)})
        failed = len(ws) < 20 or 100 * repeated > 30 * len(ws)
        want = (len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, repeated, failed)
        r = rows[i]
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == want
        assert not (failed and r["kept"])


def test_shards(spark, sf0001, texts):
    rows, slots = queries.document_shards(spark, sf0001).collect(), defaultdict(list)
    assert {r["doc_id"] for r in rows} == texts.keys()
    for r in rows:
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 1, zlib.crc32(data), "key") and r["grown_shard"] in (8, r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(8))
