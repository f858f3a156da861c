"""Repeats, areas, runs, spellings and periods against plain Python versions, on made-up incidents."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from blotter.plans import episodes, history, label_variants, period_summaries

START = datetime(2018, 1, 30)
INCIDENTS = "id string, primary_type string, occurred_at timestamp_ntz, latitude decimal(38,15), longitude decimal(38,15)"


def metres(a: tuple, b: tuple) -> float:
    (p, q), (r, s) = (map(math.radians, map(float, x)) for x in (a, b))
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(half))


def test_bursts_equal_a_sorted_loop(spark):
    rng = random.Random(3)
    rows = [(b, START + timedelta(hours=rng.randrange(24 * 90))) for b in ("a", "b", None) for _ in range(120)]
    rows += [("c", START + timedelta(days=n)) for n in range(5)] + [("d", START + timedelta(hours=23 * n)) for n in range(80)] + [("e", None)]
    expected = set()
    for block in "abcd":
        times = sorted(at for b, at in rows if b == block)
        run = times[:1]
        for at in [*times[1:], datetime.max]:
            if at - run[-1] >= timedelta(days=1):
                expected |= {(block, run[0], run[-1], len(run))} if len(run) > 1 else set()
                run = []
            run.append(at)
    found = episodes.incident_bursts(spark.createDataFrame(rows, "block string, occurred_at timestamp_ntz"))
    assert {tuple(r) for r in found.collect()} == expected
    assert ("d", START, START + timedelta(hours=23 * 79), 80) in expected


def one_change(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(a == b[:n] + b[n + 1 :] for n in range(len(b)))


def test_variants_equal_all_pairs_of_labels(spark):
    labels = ["THEFT", "theft", " THEFT ", "THEFTS", "TEFTS", "THXFT", "HTEFT", "MOTOR  VEHICLE THEFT", "Motor Vehicle Thefts", "MOTOR VEHICLES THEFTS"]
    labels += ["001XX N ÉCOLE ST", "001XX N ECOLE ST", "001XX N COLE ST", "002XX N ECOLE ST", "ABCDE1", "ABCDE2", "AAAAA", "AAAAAA", "THEFT MOTOR VEHICLE", " "]
    n = {label: 1 + at % 3 for at, label in enumerate(labels)}
    words = {label: [w for w in label.lower().split(" ") if w] for label in labels}
    long = lambda w: len(w) >= 5 and not any(c.isdigit() for c in w)

    def alike(a: list[str], b: list[str]) -> bool:
        other = [(x, y) for x, y in zip(a, b) if x != y]
        return len(a) == len(b) and (not other or len(other) == 1 and all(map(long, other[0])) and one_change(*other[0]))

    pairs = [(a, b) for a in labels for b in labels if a != b and (-n[a], a) < (-n[b], b) and alike(words[a], words[b])]
    counts = spark.createDataFrame([(kind, label, n[label]) for kind in ("type", "block") for label in labels], "kind string, label string, n long")
    found = label_variants.label_variants(counts).collect()
    assert sorted(map(tuple, found)) == sorted((kind, a, b, n[a], n[b]) for kind in ("type", "block") for a, b in pairs)
    assert len(pairs) > 12


def test_summaries_answer_within_their_error(spark):
    rng = random.Random(4)
    rows = []
    for n in range(20_000):
        at = START + timedelta(days=rng.randrange(500))
        updated = (at + timedelta(hours=int(rng.expovariate(0.01)))).strftime("%m/%d/%Y %I:%M:%S %p") if n % 4 else None
        rows.append((at.year, at, rng.choice([None, f"b{int(rng.paretovariate(0.5)) % 9000}"]), updated))
    records = spark.createDataFrame([*rows, (None, None, "b", None)], "year int, occurred_at timestamp_ntz, block string, updated_text string")
    summaries = period_summaries.monthly_summaries(records)
    found = {(r.year, r.month): r for r in period_summaries.all_periods(summaries).collect()}
    groups = defaultdict(list)
    for row in rows:
        for key in ((row[0], row[1].month), (row[0], None), (None, None)):
            groups[key].append(row)
    assert found.keys() == groups.keys()
    for key, group in groups.items():
        blocks = len({r[2] for r in group} - {None})
        days = sorted((datetime.strptime(r[3], "%m/%d/%Y %I:%M:%S %p") - r[1]) / timedelta(days=1) for r in group if r[3])
        middle = found[key].median_days
        assert found[key].n == len(group) and abs(found[key].n_blocks - blocks) <= max(2, 0.05 * blocks)
        assert sum(d <= middle for d in days) >= 0.48 * len(days) and sum(d >= middle for d in days) >= 0.48 * len(days)
    part = period_summaries.period_summary(summaries, "2018-12", "2019-01").first()
    assert part.n == sum(len(groups[key]) for key in ((2018, 12), (2019, 1)))
    assert part.median_days == pytest.approx(median(found[key].median_days for key in ((2018, 12), (2019, 1))), rel=0.2)


def test_history_applied_in_steps_equals_one_load(spark, scratch):
    rng = random.Random(5)
    line = lambda n: f"{n % 40},C,01/0{n % 9 + 1}/2018 01:00:00 AM,B{n},0,T,D,P,{'true' if n % 2 else 'false'},false,1,2," + rng.choice(
        ["", "bad", *(f"0{m}/01/2018 12:00:00 AM" for m in range(1, 10))]
    )
    lines = [(n, line(n)) for n in range(300)]
    frame = lambda rows: spark.createDataFrame(rows, "line_no long, line string")
    history.load_history(frame(lines[:200]), f"{scratch}/a")
    history.apply_export(frame(lines[200:]), f"{scratch}/a", f"{scratch}/b")
    history.load_history(frame([*lines, (300, lines[-1][1])]), f"{scratch}/c")
    stepwise, at_once = (sorted(map(str, spark.read.parquet(f"{scratch}/{t}").collect())) for t in "bc")
    assert stepwise == at_once
    table = spark.read.parquet(f"{scratch}/b")
    assert table.where("valid_to IS NULL").count() == table.select("id").distinct().count() == 40
    for moment in ("2018-01-01", "2018-05-01 12:00:00", "2030-01-01"):
        held = history.held_at(table, moment)
        assert held.count() == held.select("id").distinct().count()
    assert history.held_at(table, "2030-01-01").where(F.col("valid_to").isNotNull()).count() == 0
