"""Nearest answers, overlapping interviews and released areas on small rows, against plain recomputation."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from popsift.plans.reports import overlapping_interviews


def test_overlapping_interviews(spark):
    rng = random.Random(9)
    day = datetime(2025, 7, 1)
    rows = []
    for code in range(40):
        for _ in range(rng.randint(1, 12)):
            start = day + timedelta(hours=rng.randint(0, 100))
            rows.append((str(code), start, start + timedelta(hours=rng.choice([1, 1, 2, 30]))))
    df = spark.createDataFrame(rows, "code string, start timestamp_ntz, end timestamp_ntz")
    got = {r.code: tuple(r)[1:] for r in overlapping_interviews(df).collect()}
    for code in got:
        own = [(s, e) for c, s, e in rows if c == code]
        conflicts = sum(any(i != j and a < f and s < b for j, (s, f) in enumerate(own)) for i, (a, b) in enumerate(own))
        assert got[code] == (len(own), conflicts, max(sum(s <= t < e for s, e in own) for t, _ in own))
