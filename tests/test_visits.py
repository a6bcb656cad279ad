"""Returns and episodes of care against plain loops over made-up visits."""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

from wardlens.operators import visits
from wardlens.schema import read_encounters, read_pending

SCHEMA = "encounter_id long, patient_id string, admit_date date, discharge_date date, billing_amount decimal(10,2)"
DAY = timedelta(days=1)


def made_up_visits():
    """Few patients with many visits: same-day stays, ties, nulls, early discharges, and one busy patient."""
    draw = random.Random(3)
    people = ["P1"] * 9 + ["P2", "p2", "P3 ", "P000000000", None] + [f"R{n}" for n in range(9)]
    rows = []
    for i in draw.sample(range(10_000), 500):
        admit = date(2025, 1, 1) + draw.randrange(250) * DAY
        discharge = admit + draw.choice([-2, 0, 0, 1, 3, 9, 40]) * DAY
        rows.append((i, draw.choice(people), draw.choice([admit] * 9 + [None]), draw.choice([discharge] * 9 + [None]), draw.choice([None, Decimal(i % 90)])))
    return rows


def known(rows):
    return [r for r in rows if r[1] not in (None, "P000000000")]


def test_next_visit_and_outcome(spark):
    rows = made_up_visits()
    latest, want = max(r[2] for r in rows if r[2]), {}
    for i, patient, _, left, _ in rows:
        found = [(r[2], r[0]) for r in known(rows) if r[1] == patient and r[0] != i and r[2] and left and r[2] >= left]
        day, other = min(found, default=(None, None))
        wait = (day - left).days if day else None
        settled = patient not in (None, "P000000000") and left and latest - left >= 30 * DAY
        want[i] = (other, wait, 1 if wait is not None and wait <= 30 else 0 if settled else None)
    observed = visits.observed_readmissions(spark.createDataFrame(rows, SCHEMA).repartition(7))
    got = {r["encounter_id"]: (r["return_encounter_id"], r["days_to_return"], r["returned_30d"]) for r in observed.collect()}
    assert got == want and {v[2] for v in want.values()} == {0, 1, None}


def test_episodes(spark):
    rows, stays = made_up_visits(), defaultdict(list)
    for i, patient, admit, left, bill in known(rows):
        if admit:
            stays[patient].append((admit, i, max(admit, left or admit), bill))
    want = set()
    for patient, own in stays.items():
        episodes = []
        for stay in sorted(own):
            if episodes and stay[0] <= max(s[2] for s in episodes[-1]) + 30 * DAY:
                episodes[-1].append(stay)
            else:
                episodes.append([stay])
        for e in episodes:
            bills = [s[3] for s in e if s[3] is not None]
            want.add((e[0][1], patient, e[0][0], max(s[2] for s in e), len(e), sum(bills) if bills else None))
    found = visits.readmission_episodes(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_visits_of_both_tables(spark):
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "encounter_id long, patient_id string")
    second = spark.createDataFrame([(2, "c"), (3, "d")], "encounter_id long, patient_id string")
    assert sorted(map(tuple, visits.all_visits(first, second, ["patient_id"]).collect())) == [(1, "a"), (2, None), (3, "d")]
    assert visits.observed_readmissions(spark.createDataFrame([], SCHEMA)).collect() == []


def test_followup_trial(spark):
    """Patients share an arm, arms add up, and shares stay within chance; repeats and layout change nothing."""
    draw = random.Random(5)
    rows = [(i, draw.choice([None, "P000000000", f"P{i % 3000}", f"P{i % 3000}"]), i % 3 > 0) for i in range(9000)]
    table = spark.createDataFrame([(i, p, int(y)) for i, p, y in rows], "encounter_id long, patient_id string, readmitted_30d int")
    report, arms = visits.followup_trial(table)
    found = {r["arm"]: r for r in report.collect()}
    patients = len({p for _, p, _ in rows} - {None, "P000000000"}) + sum(p in (None, "P000000000") for _, p, _ in rows)
    total = lambda c: sum(r[c] for r in found.values())
    assert (total("patients"), total("encounters"), total("readmissions")) == (patients, 9000, 6000)
    assert abs(found["call"]["patients"] - patients / 2) < 2 * patients**0.5 + 1
    assert found["control"]["simulated_readmissions"] == found["control"]["readmissions"]
    r = found["call"]["readmissions"]
    assert abs(found["call"]["simulated_readmissions"] - 0.8 * r) < 1.6 * r**0.5 + 1
    assert arms.groupBy("person").agg({"arm": "min"}).count() == arms.select("person", "arm").distinct().count() == patients
    assert sorted(map(tuple, visits.followup_trial(table.repartition(5))[0].collect())) == sorted(map(tuple, found.values()))
    empty = visits.followup_trial(table.limit(0))[0].collect()
    assert sorted(map(tuple, empty)) == [("call", 0, 0, 0, 0, None), ("control", 0, 0, 0, 0, None)]


def test_visits_are_dealt_out_before_copies_are_sorted(spark, sf001):
    found = visits.all_visits(read_encounters(spark, sf001), read_pending(spark, sf001), ["patient_id"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan[plan.index("partial_min") :]
