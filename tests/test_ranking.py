"""Positions within groups against a brute force over built rows."""

import random

from pyspark.sql import functions as F

from nodflow.operators import reports
from nodflow.operators.ranking import rank_within

SPREAD = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


def _with_conf(spark, settings, run):
    prior = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return run()
    finally:
        for k, v in prior.items():
            spark.conf.set(k, v)


def _sort_key(text):
    # Binary order of the UTF-8 bytes, as Spark compares strings.
    return text.encode("utf-8")


def test_hot_group_ranked_across_many_partitions(spark):
    rng = random.Random(11)
    rows = [("hot", f"lender {i:05d}", rng.randint(1, 40)) for i in range(5000)]  # one group holds most rows
    rows += [("warm", f"w{i}", rng.randint(1, 5)) for i in range(200)]
    rows += [("warm", "Ähnlich", 3), ("warm", "zeta", 3), ("warm", "Zeta", 3)]  # ties broken by binary name order
    rows += [("lone", "only", 1)]
    rows += [(None, "a", 2), (None, "b", 2), (None, "c", 9)]
    df = spark.createDataFrame(rows, "g string, name string, n bigint")
    order = [F.desc("n"), F.asc("name")]
    got = _with_conf(spark, SPREAD, lambda: rank_within(df, "g", order, "pos").collect())
    assert len(got) == len(rows)
    expected = {}
    groups = {}
    for g, name, n in rows:
        groups.setdefault(g, []).append((name, n))
    for g, members in groups.items():
        ranked = sorted(members, key=lambda m: (-m[1], _sort_key(m[0])))
        for pos, (name, _) in enumerate(ranked, start=1):
            expected[(g, name)] = pos
    assert {(r.g, r.name): r.pos for r in got} == expected


def test_lender_shares_sum_to_100_and_ranks_are_distinct(spark):
    rows = [("A", f"l{i}", 1 + i % 7) for i in range(400)] + [("B", "x", 5), ("B", "y", 5)]
    mart = spark.createDataFrame(rows, "county_name string, lender_name string, nod_count bigint")
    out = _with_conf(spark, SPREAD, lambda: reports.lender_share_by_county(mart).collect())
    by_county = {}
    for r in out:
        by_county.setdefault(r.county_name, []).append(r)
    for county, members in by_county.items():
        assert abs(sum(r.county_share_pct for r in members) - 100.0) < 1e-9
        assert sorted(r.county_rank for r in members) == list(range(1, len(members) + 1))
    assert {r.lender_name: r.county_rank for r in by_county["B"]} == {"x": 1, "y": 2}
