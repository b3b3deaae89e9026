"""Range counting and range cover without range joins, against brute force on random inputs."""

import random

import pytest
from pyspark.sql import functions as F

from logsieve.operators import reports


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_ranges_against_brute_force(spark, seed):
    rng = random.Random(seed)
    points = [rng.randrange(0, 10_000) for _ in range(600)] + [None, 5, 5, 5]
    ranges = []
    for _ in range(12):
        a, b = rng.randrange(-100, 10_100), rng.randrange(-100, 10_100)
        ranges.append((min(a, b), max(a, b)))
    ranges += [(9_000, 9_000), (20_000, 30_000), (-50, -10), (0, 10_000)]
    pdf = spark.createDataFrame([(p,) for p in points], "event_id bigint")
    rdf = spark.createDataFrame([(i, lo, hi) for i, (lo, hi) in enumerate(ranges)], "rid int, lo bigint, hi bigint")

    got = {r.rid: r.n_points for r in reports.count_points_in_ranges(pdf, rdf).collect()}
    want = {i: sum(1 for p in points if p is not None and lo <= p <= hi) for i, (lo, hi) in enumerate(ranges)}
    assert got == want

    narrow = rdf.where(F.col("hi") - F.col("lo") < 3_000)
    covered = sorted(r.event_id for r in reports.points_covered(pdf, narrow).collect())
    spans = [(r.lo, r.hi) for r in narrow.collect()]
    assert covered == sorted(p for p in points if p is not None and any(lo <= p <= hi for lo, hi in spans))


def test_ranges_up_to_the_largest_id(spark):
    top = 2**63 - 1
    points = spark.createDataFrame([(p,) for p in (-(2**63), 0, top - 1, top, top)], "event_id bigint")
    ranges = spark.createDataFrame([(0, top, top), (1, 0, top), (2, -(2**63), 0)], "rid int, lo bigint, hi bigint")
    got = {r.rid: r.n_points for r in reports.count_points_in_ranges(points, ranges).collect()}
    assert got == {0: 2, 1: 4, 2: 2}
    covered = reports.points_covered(points, ranges.where("rid = 0")).collect()
    assert [r.event_id for r in covered] == [top, top]
