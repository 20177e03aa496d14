"""Exact discrete quantiles against a brute force over built rows."""

import random

from nodflow.operators.quantiles import exact_quantiles

QS = (("p10", 0.1), ("p25", 0.25), ("p50", 0.5), ("p90", 0.9), ("p100", 1.0))


def brute(values, q):
    vals = sorted(values)
    n = len(vals)
    return next(v for i, v in enumerate(vals) if (i + 1) >= q * n)


def test_skewed_group_split_over_many_partitions(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 4000)) / 4) for _ in range(6000)]  # one group holds most rows
    rows += [("warm", float(rng.randint(0, 50))) for _ in range(300)]
    rows += [("lone", 3.5)]
    rows += [("warm", None), ("hot", None)]
    rows += [(None, 1.0), (None, 2.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    # Sixteen range partitions, kept apart, so the hot group's running counts cross partitions.
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    prior = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = {r.g: r for r in exact_quantiles(df, "g", "v", QS).collect()}
    finally:
        for k, v in prior.items():
            spark.conf.set(k, v)
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g].n == len(vals)
        for name, q in QS:
            assert got[g][name] == brute(vals, q), (g, name)


def test_group_with_only_nulls_has_no_row(spark):
    df = spark.createDataFrame([("a", None), ("b", 1.0)], "g string, v double")
    assert [r.g for r in exact_quantiles(df, "g", "v", QS).collect()] == ["b"]
