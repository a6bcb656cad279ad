"""The line index: compaction, merging without a shuffle, and deliveries that come later."""

import random
from collections import Counter

from wardlens.llm import line_dedup
from wardlens.session import scratch_path


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_new_batches_are_shuffled_and_runs_last(spark):
    draw, folder, counts, last = random.Random(2), scratch_path(spark, "kept-runs"), Counter(), {}
    for batch in range(7, 0, -1):
        # Closed and opened again each time, as in a later session.
        runs = line_dedup.LineRuns(spark, folder, common_in=5, fanout=3)
        rows = {(draw.randrange(60), batch * 100 + draw.randrange(100)) for _ in range(80)}
        common = {line for line, n in counts.items() if n >= 5}
        for line, i in rows:
            if line not in common:
                counts[line] += 1
                last[line] = max(last.get(line, 0), i)
        new = spark.createDataFrame([(bytes([line]), i) for line, i in rows], "line binary, id long")
        merged = plan(runs.counted(new))
        assert merged.count("SortMergeJoin") == len(runs.runs) and merged.count("Exchange") == 1
        runs.add(new)
        found = {r["line"][0]: (r["n_docs"], r["last_id"]) for r in runs.common().collect()}
        assert found == {line: (n, last[line]) for line, n in counts.items() if n >= 5}
        assert len(runs.runs) <= 4
        runs.close()
    assert line_dedup.LineRuns(spark, folder).common().count() == len(found)


def test_later_deliveries(spark):
    line, other = "a line of more than forty characters that comes again", "another line of more than forty characters, seen once"
    delivery = lambda first, n, text: spark.createDataFrame([(i, text) for i in range(first, first + n)], "doc_id long, text string")
    runs = line_dedup.LineRuns(spark)
    for first, n, left in ((0, 3, line), (10, 3, line), (20, 2, None)):
        rows = line_dedup.drop_known_lines(delivery(first, n, f"x\n {line.upper()}\n{other if first == 20 else first}"), runs).collect()
        assert len(rows) == n
        for r in rows:
            assert (r["n_lines"], r["n_dropped"]) == (3, 0 if left else 1)
            assert r["doc"]["text"] == (f"x\n {line.upper()}\n{first}" if left else f"x\n{other}")
