"""Exact median and top-N per group against brute force, with a hot group and null keys."""

import random
import statistics

from pyspark.sql import functions as F

from slabstack.operators.stats import exact_median, top_n_per_group


def test_exact_median_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(4000):  # one hot group holds about a third of the rows
        rows.append(("hot", round(rng.uniform(1, 50), 2)))
    for g in range(300):
        for _ in range(rng.randint(1, 9)):
            rows.append((f"g{g}", float(rng.choice([1, 2, 2, 3, 10.01, 10.02]))))
    rows += [("nulls", None), ("nulls", None), (None, 5.0), (None, 7.0), ("pair", 10.01), ("pair", 10.02)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(16)
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    want = {}
    for k, v in rows:
        if v is not None:
            want.setdefault(k, []).append(v)
    want = {k: statistics.median(vs) for k, vs in want.items()}
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9, k
    assert abs(got["pair"] - 10.015) < 1e-9


def test_top_n_per_group_is_total_and_bounded(spark):
    rng = random.Random(3)
    rows = [(f"w{w}", f"c{c:04d}", float(rng.randint(1, 20))) for w in range(3) for c in range(500)]
    df = spark.createDataFrame(rows, "w string, c string, p double")
    got = top_n_per_group(df, ["w"], [F.col("p").desc(), F.col("c").asc()], 25, salt_on=["c"]).collect()
    for w in ("w0", "w1", "w2"):
        mine = sorted((r.rank, r.c) for r in got if r.w == w)
        want = sorted((r for r in rows if r[0] == w), key=lambda r: (-r[2], r[1]))[:25]
        assert [c for _, c in mine] == [r[1] for r in want]
        assert [k for k, _ in mine] == list(range(1, 26))
