"""Hard negatives against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from basketcpi.llm.hard_negatives import Best, RTree, hard_negatives, labelled_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, block string, v int"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", 0) for i, v, label in rows], SCHEMA)


def expected(rows, is_anchor):
    """All scores, sorted."""
    kept = {i: (np.floor(np.float64(np.float32(v)) * 256).astype(int), label) for i, v, label in rows}
    out = []
    for a, (va, la) in kept.items():
        if not is_anchor(a):
            continue
        scores = sorted((-int(v @ va), i, label) for i, (v, label) in kept.items() if i != a)
        for s, p, _ in [x for x in scores if x[2] == la][:5]:
            near = [(-m, i) for m, i, label in scores if label != la and -30 * s <= -100 * m <= -90 * s][:10]
            out += [(a, p, r + 1, i, -s, m) for r, (m, i) in enumerate(near)]
    return sorted(out)


def test_equals_all_scores(spark):
    # Made up for the test: clusters, ties, repeated vectors and one frequent label.
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (centres[i % 5] + rng.normal(size=6) * 0.4).round(1).tolist(), int(i % 3 and i % 5)) for i in range(3000)]
    rows += [(5000 + i, rows[7][1], 2) for i in range(300)]
    found = hard_negatives(labelled_vectors(frame(spark, rows)), F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 100 == 0)


def test_odd_rows(spark):
    # Made up for the test: nulls, infinite components, repeated ids, lone labels and anchors without positives.
    good = [(0, [1.0, 0.5], 1), (1, [1.0, 0.25], 1), (2, [0.5, 0.5], 2), (3, [0.5, 0.25], 3), (100, [1.0, 1.0], 9)]
    bad = [(4, None, 1), (5, [1.0, None], 1), (6, [1.0, float("inf")], 2), (7, [float("nan"), 0.0], 2), (8, [1.0, 1.0], None), (None, [1.0, 1.0], 2)]
    anchors = F.col("vec_id") % 100 == 0
    found = hard_negatives(labelled_vectors(frame(spark, good + bad + good[:2])), anchors)
    assert sorted(map(tuple, found.collect())) == expected(good, lambda i: i % 100 == 0) != []
    assert hard_negatives(labelled_vectors(frame(spark, [])), anchors).collect() == []


def test_tree_skips_boxes():
    rng = np.random.default_rng(1)
    data = rng.integers(-500, 500, (5000, 3))
    tree = RTree(np.arange(5000), data)
    opened = []

    class Counted(Best):
        def add(self, ids, scores, own):
            opened.append(len(ids))
            super().add(ids, scores, own)

    best = Counted(10, -100_000, 200_000)
    tree.search(data[0], [best], 0)
    scores = data @ data[0]
    order = [i for i in np.lexsort((np.arange(5000), -scores)) if i and -100_000 <= scores[i] <= 200_000][:10]
    assert best.ids.tolist() == order
    assert sum(opened) < 2500
