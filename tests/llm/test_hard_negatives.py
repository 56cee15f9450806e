"""Hard negatives against scoring all rows; the vectors are made up."""

import numpy as np
import pytest

from mixlens.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, score string, bucket int"


def expected(rows, every=10):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors, found = np.array([r[2] for r in rows]), set()
    for a in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[a]]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            found |= {(ids[a], ids[p], rank + 1, ids[i], scores[p], scores[i]) for rank, i in enumerate(near)}
    return found


@pytest.mark.parametrize("spread", [1.0, 0.2])
def test_equals_scoring_all_rows(spark, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 12))
    points = np.floor(100 * (centres[rng.integers(4, size=300)] + spread * rng.normal(size=(300, 12)))).astype(int)
    points[50:80] = points[49]  # ties
    points[120], points[130] = 0, -points[49]
    rows = [(i, int(rng.integers(3)), p.tolist(), "x", 1) for i, p in enumerate(points)]
    odd = [(1000, None, rows[0][2], None, None), (1010, 1, None, None, None), (1020, 1, [None] * 12, None, None), (1030, 1, [1, 2], None, None), (None, 1, rows[0][2], None, None)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    for block in (8000, 70):
        found = {tuple(r) for r in hard_negatives.mine(table, anchor_every=10, block=block).collect()}
        assert found == expected(rows)


def test_ranges_leave_rows_out():
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(size=(500, 8)) * 10 + 100 * np.eye(8)[k] for k in range(8)])
    bucket = hard_negatives.Bucket(np.arange(4000), np.zeros(4000), points)
    scores = points @ points[0]
    rows = bucket.above(points[0], float(np.sort(scores)[-20]), 4)
    assert set(np.argsort(-scores)[:20]) <= set(rows.tolist()) and len(rows) < 600


def test_without_rows_or_anchors(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA)).count() == 0
    assert hard_negatives.mine(spark.createDataFrame([(1, 1, [1, 2], None, None)], SCHEMA)).count() == 0
