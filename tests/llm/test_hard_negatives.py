"""Hard negatives equal those of a plain search over all pairs."""

import math
import random

from pyspark.sql import functions as F

from subtally.llm import hard_negatives


def plain_search(rows, anchors, count=5):
    """``rows`` as (id, vector, label), each id once."""
    out = []
    levels = {row: [math.floor(256 * x) for x in vector] for row, vector, _ in rows}
    labels = {row: label for row, _, label in rows}
    for anchor in anchors & set(levels):
        scores = {row: sum(x * y for x, y in zip(levels[anchor], vector)) for row, vector in levels.items()}
        order = sorted((row for row in levels if row != anchor), key=lambda row: (-scores[row], row))
        for positive in [row for row in order if labels[row] == labels[anchor]][:count]:
            near = [row for row in order if labels[row] != labels[anchor]
                    and 80 * scores[positive] <= 100 * scores[row] <= 100 * scores[positive]]
            out += [(anchor, positive, rank + 1, row, scores[positive], scores[row]) for rank, row in enumerate(near[:count])]
    return sorted(out)


def test_equals_a_search_over_all_pairs(spark):
    draws = random.Random(3)
    rows = [(k, [draws.choice([-0.5, 0.25, 0.5, 0.7]) for _ in range(3)], k % 3) for k in range(90)]  # many equal scores
    rows += [(k, [1e5 * draws.random(), 1.0], 1) for k in range(90, 95)]  # short vectors, large scores
    odd = [(200, None, 1), (201, [0.1, None, 0.2], 1), (202, [float("nan"), 1.0, 1.0], 1), (203, [0.1, float("inf"), 0.0], 0),
           (210, [0.1, 0.1, 0.1], None), (None, [0.1, 0.1, 0.1], 1), rows[3], rows[10]]
    vectors = spark.createDataFrame([(*row, "x") for row in rows + odd],
                                    "vec_id long, embedding array<double>, label int, score string").repartition(3)
    anchors = {row for row in range(0, 95, 10)}
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_search(rows, anchors)


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect() == []


def test_products_stay_exact():
    import numpy as np

    large = np.array([[3_000_000_019, 7], [-5, 1]])
    assert hard_negatives.inner_products(large, large).tolist() == [[3_000_000_019 ** 2 + 49, -15_000_000_088], [-15_000_000_088, 26]]
