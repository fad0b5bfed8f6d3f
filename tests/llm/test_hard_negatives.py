"""Hard negatives against scoring all pairs, on made-up vectors."""

import numpy as np

from roomledger.llm import hard_negatives
from roomledger.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, score string"


def plainly_mined(rows, every=5):
    rows = [r for r in rows if r[1] is not None and r[2] is not None and None not in r[2]]
    found = []
    for i, (anchor, label, vector, _) in enumerate(rows):
        if anchor is None or anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), float("inf") if n is None else n, other == label)
                        for j, (n, other, v, _) in enumerate(rows) if j != i)
        for positive, positive_id, _ in [s for s in scored if s[2]][:5]:
            fit = [s for s in scored if not s[2] and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            found += [(anchor, positive_id, rank, n, -positive, -s) for rank, (s, n, _) in enumerate(fit, 1)]
    return sorted(found)


def mined(spark, rows, parts=3):
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(parts), every=5).collect()
    return sorted(tuple(float("inf") if x is None else x for x in r) for r in found)


def made_up_rows(n, size=12, spread=6):
    rng = np.random.default_rng(3)
    centres = rng.integers(-spread, spread, (4, size))
    ids = rng.permutation(5 * n)[:n]
    return [(int(i), int(k), (centres[k] // 2 + rng.integers(-spread, spread, size)).tolist(), "x") for i, k in zip(ids, rng.integers(0, 4, n), strict=True)]


def test_finds_what_scoring_all_pairs_finds(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "FILE_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 10)
    rows = made_up_rows(300)
    assert mined(spark, rows) == plainly_mined(rows) != []


def test_odd_rows(spark):
    rows = made_up_rows(60)
    rows += rows[:8] * 2 + [(5, 1, None, "x"), (10, None, [1, 2], "x"), (15, 1, [1, None], "x"), (20, 1, [], "x"), (None, 2, rows[3][2], "x"),
                            (25, 0, [9, 9], "x"), (30, 3, [2**28] * 12, "x"), (2**62, 3, [2**28] * 11 + [2**28 - 1], "x")]
    assert mined(spark, rows) == plainly_mined(rows)


def test_equal_vectors_are_ordered_by_id(spark):
    rows = [(i, i % 2, [3, 4] if i % 2 else [4, 4], "x") for i in range(50)]
    assert mined(spark, rows) == plainly_mined(rows) != []


def test_empty_table(spark):
    assert mined(spark, [], 1) == []


def test_summaries_bound_the_product():
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=(50, 30)), rng.normal(size=(70, 30))
    widths = []
    for segments in hard_negatives.SEGMENTS:
        (mean_a, deviation_a), (mean_b, deviation_b) = hard_negatives.summary(a, segments), hard_negatives.summary(b, segments)
        middle, reach = mean_a @ mean_b.T, deviation_a @ deviation_b.T + 1e-3
        assert (np.abs(a @ b.T - middle) <= reach).all()
        widths.append(reach.mean())
    assert widths == sorted(widths, reverse=True)
