"""Keep or reject documents by a decision list that is learned from labelled examples.

Everything runs as Spark SQL expressions: the statistics of a text, the counts that the learner
needs, and the finished list, which is one CASE expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.text import LOWER, SPACE_CLASS, SPACES, UPPER, let, saved, whole_text, without_spaces

SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: What the learner may set thresholds on: shares, so that a rule means the same for every length.
SHARES = {
    "symbol_share": "try_divide(n_symbols, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "mark_share": "try_divide(n_marks, n_words)",
    "digit_share": "try_divide(n_digits, word_chars)",
    "word_length": "try_divide(word_chars, n_words)",
    "repeat_share": "try_divide(n_repeat_words, n_words)",
    "line_repeat_share": "try_divide(n_dup_lines, n_lines)",
    "line_words": "try_divide(n_words, n_lines)",
    "distinct_share": "try_divide(n_distinct_words, n_words)",
}


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words inside an 8-word window that occurs twice or more in the text."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda all_, p, i, step: F.coalesce(F.get(all_, i + step)["h"] == p["h"], F.lit(False))
        twice = let(placed, lambda all_: F.filter(all_, lambda p, i: same(all_, p, i, -1) | same(all_, p, i, 1)))
        starts = F.sort_array(F.transform(twice, lambda p: p["i"]))
        # a window adds 8 words, or as many as lie before the next repeated window
        added = let(starts, lambda s: F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)))))
        count = F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(count)

    starts = F.sequence(F.lit(1), F.size(words) - WINDOW + 1)
    windows = F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, WINDOW)))
    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(let(windows, covered))


def text_statistics(text: Column) -> Column:
    """A struct of counts over one text; null counts as empty, and an empty text has one line."""
    text = whole_text(text)
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_CLASS + "+"))
    full_lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    from_words = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    from_lines = let(full_lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return F.struct(
        from_words.alias("words"),
        from_lines.alias("lines"),
        F.length(without_spaces(text)).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        _count_of(text, UPPER).alias("n_capitals"),
        _count_of(text, "!?").alias("n_marks"),
        _count_of(text, "0123456789").alias("n_digits"),
    )


def with_statistics(docs: DataFrame, text_col: str, keep: list[Column]) -> DataFrame:
    """``keep`` with the counts of each text and the shares that rules are set on (0 where undefined)."""
    counted = docs.select(*keep, text_statistics(F.col(text_col)).alias("s"))
    flat = counted.select(*counted.columns[:-1], "s.words.*", "s.lines.*", *[F.col("s")[c].alias(c) for c in ("word_chars", "n_symbols", "n_capitals", "n_marks", "n_digits")])
    return flat.withColumns({name: F.coalesce(F.expr(share), F.lit(0.0)) for name, share in SHARES.items()})


def base_failed() -> Column:
    """Fixed checks before any learned rule: under 20 words, or over 30 % of them repeated."""
    return (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)


@dataclass(frozen=True)
class Condition:
    """``name`` is above the threshold, or at most the threshold. ``cut`` is the threshold's place
    among the share's cuts, for rows that hold bins instead of shares."""

    name: str
    above: bool
    threshold: float
    cut: int

    def column(self, binned: bool = False) -> Column:
        value, threshold = F.col(self.name), self.cut if binned else self.threshold
        return value > threshold if self.above else value <= threshold


def _all(conditions: list[Condition], binned: bool = False) -> Column:
    return reduce(lambda a, b: a & b, [c.column(binned) for c in conditions])


def _counts(rows: DataFrame) -> tuple[int, int]:
    """(bad, good) documents among ``rows``."""
    got = rows.agg(F.sum("bad"), F.sum(1 - F.col("bad"))).first()
    return got[0] or 0, got[1] or 0


def _log_share(bad: int, good: int) -> float:
    """log2 of the share of bad documents, smoothed by one document of each kind."""
    return log2((bad + 1) / (bad + good + 2))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]], bad: int, good: int, min_bad: int) -> Condition | None:
    """The condition with the largest information gain on the bad documents, from one grouped count."""
    bins = F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("bin")) for name in cuts])
    table = rows.select("bad", F.explode(bins).alias("b")).groupBy("b.name", "b.bin").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
    base, best = _log_share(bad, good), (0.0, None)
    for name in sorted(cuts):
        mine = [r for r in table if r["name"] == name]
        for cut, threshold in enumerate(cuts[name]):
            high = [r for r in mine if r["bin"] > cut]
            b, g = sum(r["bad"] for r in high), sum(r["n"] - r["bad"] for r in high)
            for above, p, n in ((True, b, g), (False, bad - b, good - g)):
                gain = p * (_log_share(p, n) - base) if p >= min_bad else 0.0
                if gain > best[0]:
                    best = (gain, Condition(name, above, threshold, cut))
    return best[1]


def _grow(rows: DataFrame, cuts: dict[str, list[float]], max_conditions: int, min_bad: int) -> list[Condition]:
    """Add the best condition again and again, until no good document is covered."""
    rule: list[Condition] = []
    bad, good = _counts(rows)
    while good and bad >= min_bad and len(rule) < max_conditions:
        condition = _best_condition(rows, cuts, bad, good, min_bad)
        if condition is None:
            break
        rule.append(condition)
        rows = rows.where(condition.column(binned=True))
        bad, good = _counts(rows)
    return rule


def _prune(rows: DataFrame, rule: list[Condition]) -> tuple[list[Condition], int, int]:
    """The first conditions of ``rule`` that do best on the pruning part; bad and all documents that they cover."""
    rows = rows.select("bad", "for_pruning", *[_all(rule[: n + 1], binned=True).alias(f"met{n}") for n in range(len(rule))])
    wanted = []
    for n in range(len(rule)):
        met, pruning = F.col(f"met{n}"), F.col(f"met{n}") & F.col("for_pruning")
        wanted += [F.coalesce(F.sum(F.when(where, value)), F.lit(0)) for where in (pruning, met) for value in (F.col("bad"), F.lit(1))]
    sums = list(rows.agg(*wanted).first())
    by_length = [sums[4 * n : 4 * n + 4] for n in range(len(rule))]
    best = max(range(len(rule)), key=lambda n: ((2 * by_length[n][0] - by_length[n][1]) / (by_length[n][1] + 2), n))
    return rule[: best + 1], by_length[best][2], by_length[best][3]


def learn_rules(labelled: DataFrame, max_rules: int = 12, max_conditions: int = 4, min_precision: float = 0.95, min_bad: int = 5, cuts_per_share: int = 24) -> list[list[Condition]]:
    """An ordered list of rules, each a conjunction of thresholds that bad documents meet.

    ``labelled`` has the shares, ``bad`` (1 or 0) and ``for_pruning`` (boolean). Rules are learned
    one after another on the documents that earlier rules leave. Each grows on the growing part by
    the condition with the largest information gain, and is then cut back to the first conditions
    that do best on the pruning part. The list ends at the first rule whose precision over both
    parts is under ``min_precision`` or that covers fewer than ``min_bad`` bad documents.
    Thresholds lie halfway between neighbouring quantiles of the bad and the good documents, so a
    rule keeps its distance from both.
    """
    points = [(i + 1) / (cuts_per_share + 1) for i in range(cuts_per_share)]
    quantiles = labelled.groupBy("bad").agg(*[F.percentile_approx(name, points, 1000).alias(name) for name in SHARES]).collect()
    if not quantiles:
        return []
    seen = {name: sorted({v for row in quantiles for v in row[name] or []}) for name in SHARES}
    cuts = {name: [(a + b) / 2 for a, b in zip(values, values[1:])] or values for name, values in seen.items()}
    above = lambda name: F.aggregate(F.lit(cuts[name]), F.lit(0), lambda n, cut: n + (F.col(name) > cut).cast("int"))
    left = saved(labelled.select("bad", "for_pruning", *[above(name).alias(name) for name in SHARES]), "binned-statistics")
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        grown = _grow(left.where(~F.col("for_pruning")), cuts, max_conditions, min_bad)
        if not grown:
            break
        rule, caught, covered = _prune(left, grown)
        if caught < min_bad or caught < min_precision * covered:
            break
        rules.append(rule)
        left = left.where(~_all(rule, binned=True))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as one expression: the number of the first rule that a document meets, or null."""
    out = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules):
        out = out.when(_all(rule), F.lit(number))
    return out


def judge(docs: DataFrame, labels: DataFrame, carry: Sequence[str], id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> tuple[DataFrame, list[list[Condition]]]:
    """(documents as ``doc``, with their counts, ``rule``, ``base_failed`` and ``kept``; the rules).

    ``labels`` gives ``label_col`` 1 for good and 0 for bad documents by id; rows without a label
    are not learned from. A document is rejected when it fails the fixed checks or meets a rule.
    ``doc`` holds the columns ``carry`` of ``docs``. Without labels only the fixed checks decide.
    Statistics are computed once, for every row and over whole texts; rows that repeat an id are
    judged each by its own text.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc")
    measured = saved(with_statistics(docs, text_col, [doc, F.col(id_col).alias("labelled_id")]), "text-statistics")
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("labelled_id"), (1 - F.col(label_col)).cast("int").alias("bad"))
    pruning = (F.pmod(F.xxhash64("labelled_id", F.lit("prune")), F.lit(3)) == 0).alias("for_pruning")
    sample = measured.where(~base_failed()).select("labelled_id", *SHARES).join(known, "labelled_id")
    rules = learn_rules(sample.select("bad", pruning, *SHARES))
    judged = measured.withColumn("rule", verdict(rules)).withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()), rules
