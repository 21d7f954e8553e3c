"""Calibration, drift, hindsight costs and the merged record table against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from holdwise.operators.calibration import calibrate
from holdwise.operators.drift import feature_drift


def plain_isotonic(rows, at):
    """The rising least-squares fit by its max-min formula, interpolated at ``at``."""
    if not rows:
        return None
    scores = sorted({s for s, _ in rows})

    def mean(lo, hi):
        some = [y for s, y in rows if lo <= s <= hi]
        return sum(some) / len(some)

    fit = [max(min(mean(lo, hi) for hi in scores if hi >= s) for lo in scores if lo <= s) for s in scores]
    if at <= scores[0] or at >= scores[-1]:
        return fit[0] if at <= scores[0] else fit[-1]
    k = max(i for i, s in enumerate(scores) if s <= at)
    return fit[k] + (fit[k + 1] - fit[k]) * (at - scores[k]) / (scores[k + 1] - scores[k])


def test_calibration_matches_the_plain_fit(spark):
    rng = random.Random(5)
    train = [("m", rng.randrange(60) / 60, None) for _ in range(400)]
    train = [(m, s, int(rng.random() < s)) for m, s, _ in train]
    train += [("tied", 0.5, k % 2) for k in range(9)] + [("ones", s / 10, 1) for s in range(5)]
    train += [("four", s, y) for s, y in ((0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1))]
    test = [(m, s / 97) for m in ("m", "tied", "ones", "four", "unseen") for s in range(-3, 101, 4)] + [("four", 0.35)] * 2
    schema = "model_name string, p_spoilage double, y_true int"
    got = calibrate(spark.createDataFrame(train, schema), spark.createDataFrame(test, "model_name string, p_spoilage double"), "model_name")
    rows = got.collect()
    assert len(rows) == len(test)
    for m, s, value in rows:
        want = plain_isotonic([(a, y) for model, a, y in train if model == m], s)
        assert value is None if want is None else value == pytest.approx(want, abs=1e-12), (m, s)
    assert [r[2] for r in rows if r[:2] == ("four", 0.35)] == pytest.approx([0.75, 0.75])


def test_drift_of_small_tables(spark):
    rows = [("train", float(x), c, None) for x, c in zip((1, 2, 3, 4), "aabb")] + [("test", 3.0, "a", 1.0), ("test", 4.0, "c", float("nan"))]
    rows += [("test", None, None, None)]
    table = spark.createDataFrame(rows, "split string, x double, c string, late double")
    found = {r[0]: tuple(r)[1:] for r in feature_drift(table, ["x", "late"], ["c"]).collect()}
    assert found == {"x": (4, 2, 0.5), "c": (4, 2, 0.5), "late": (0, 1, None)}
