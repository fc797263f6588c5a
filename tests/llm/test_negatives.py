"""Hard negatives against a brute-force search, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from macrolens.llm import negatives

COLUMNS = "vec_id long, label int, embedding array<float>, score int, positive string"
NAN, INF = float("nan"), float("inf")


def searched(rows, positives=5, most=5, percent=80):
    """The result by scoring every row with every anchor (ids divisible by 10)."""
    rows = sorted({(i, l, tuple(v)) for i, l, v in rows if None not in (i, l, v) and None not in v and np.isfinite(v).all()})
    whole = [[int(np.floor(256 * np.float64(np.float32(x)))) for x in v] for _, _, v in rows]
    found = []
    for a, (anchor, label, _) in enumerate(rows):
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(whole[a], w)), rows[k][0], k) for k, w in enumerate(whole))
        for s, match, _ in [x for x in scored if rows[x[2]][1] == label and x[2] != a][:positives]:
            fit = [(i, -t) for t, i, k in scored if rows[k][1] != label and percent * -s <= 100 * -t <= 100 * -s][:most]
            found += [(anchor, match, k + 1, i, -s, t) for k, (i, t) in enumerate(fit)]
    return sorted(found)


def mined(spark, rows, **options):
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], COLUMNS).repartition(3)
    return sorted(map(tuple, negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, **options).collect()))


@pytest.mark.parametrize("seed, width, spread", [(0, 64, 0.15), (1, 13, 0.15), (2, 8, 30.0), (3, 3, 0.01)])
def test_equals_a_full_search(spark, seed, width, spread):
    random = np.random.default_rng(seed)
    rows = [(k, int(random.integers(4)), (spread * random.normal(size=width) + spread / 4).tolist()) for k in range(300)]
    assert mined(spark, rows) == searched(rows)
    assert mined(spark, rows, positives=2, negatives=1, percent=95) == searched(rows, 2, 1, 95)


def test_many_equal_vectors_go_by_id(spark):
    rows = [(k, k % 3, [0.5, 0.25]) for k in range(200)] + [(k, k % 3, [0.45, 0.25]) for k in range(200, 260)]
    assert mined(spark, rows) == searched(rows)


def test_odd_rows(spark):
    rows = [(k, k % 2, [0.1 * k, 0.3]) for k in range(12)]
    odd = [(None, 1, [1.0]), (20, None, [1.0]), (30, 1, None), (40, 1, [None, 1.0]), (50, 0, [NAN]), (60, 0, [INF, 1.0]),
           (70, 1, []), (80, 0, [0.9]), (11, 1, [0.4, 0.4]), *rows[:4]]
    assert mined(spark, rows + odd) == searched(rows + odd)
    assert mined(spark, []) == [] == mined(spark, [(1, 1, [1.0])])


def test_scores_by_lookup_equal_products():
    random = np.random.default_rng(5)
    for most in (1, 200, 40000):
        rows, anchors = random.integers(-most, most + 1, (50, 24)), random.integers(-most, most + 1, (7, 24))
        assert (negatives.scores(negatives.subset_sums(anchors), negatives.bit_planes(rows)) == rows @ anchors.T).all()


def test_scores_beyond_the_range_are_refused(spark):
    with pytest.raises(Exception, match="48 bits"):
        mined(spark, [(0, 1, [1e6] * 8), (1, 1, [1e6] * 8)])
