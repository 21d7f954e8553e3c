"""Scores as of a moment, explained scores, simulated costs and boosted trees against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from holdwise.operators import encoding, explain, models
from holdwise.operators.history import value_as_of
from holdwise.operators.simulation import simulate_policies
from holdwise.settings import DEFAULT_SETUP, GridCosts


def test_value_as_of_matches_a_plain_search(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)

    def moment():
        return start + dt.timedelta(days=rng.randrange(150), hours=12 * rng.randrange(2))

    events = {(rng.choice([1, 1, 1, 2, 3]), moment()): rng.choice([None, rng.random()]) for _ in range(150)}
    rows = [(n, rng.choice([1, 2, 3, 4, None]), rng.choice([moment(), moment(), None])) for n in range(200)]
    asked = spark.createDataFrame(rows, "n long, key long, at timestamp_ntz")
    told = spark.createDataFrame([(*k, v) for k, v in events.items()], "key long, told timestamp_ntz, p double")
    got = {r["n"]: r["known"] for r in value_as_of(asked, told, "key", "at", "told", "p", "known").collect()}
    assert len(got) == len(rows)
    for n, key, at in rows:
        early = [(t, v) for (k, t), v in events.items() if at and k == key and t <= at and v is not None]
        assert got[n] == (max(early)[1] if early else None), (n, key, at)
    assert value_as_of(asked, told.limit(0), "key", "at", "told", "p", "known").where("known is null").count() == len(rows)


@pytest.fixture(scope="module")
def trips(spark):
    rng = random.Random(8)
    rows = []
    for n in range(600):
        x, c = rng.gauss(0, 1), rng.choice("aaabbc")
        risk = 1 / (1 + math.exp(-(1.5 * x + (c == "b"))))
        rows.append((n, x if n % 9 else None, 1.0, c, int(rng.random() < risk)))
    return spark.createDataFrame(rows, "SEQ_ID long, x double, same double, c string, target_spoilage int").persist()


def test_contributions_add_up_to_the_score(spark, trips):
    spec = encoding.fit_design(trips, ["x", "same"], ["c"])
    model = models.fit_pipeline(trips, spec, "logistic")
    weights = model.stages[-1].coefficients.toArray().tolist()
    rows = trips.limit(20).unionByName(spark.createDataFrame([(-1, float("nan"), 2.0, "unseen", 0)], trips.schema))
    parts = explain.contributions(rows, trips, spec, weights).collect()
    assert len(parts) == 21 * 3
    n = trips.count()
    share = {r["c"]: r["count"] / n for r in trips.groupBy("c").count().collect()}
    usual = sum(w * share[name[-1]] for w, name in zip(weights, spec.names) if name.startswith("cat__"))
    unseen = {r["feature"]: r["contribution"] for r in parts if r["SEQ_ID"] == -1}
    assert unseen["c"] == pytest.approx(-usual)
    for r in models.score(model, rows).collect():
        total = sum(p["contribution"] for p in parts if p["SEQ_ID"] == r["SEQ_ID"])
        odds = math.log(r["p_spoilage"] / (1 - r["p_spoilage"]))
        assert total == pytest.approx(odds - model.stages[-1].intercept - usual, abs=1e-8)


def test_boosted_trees_beat_the_base_rate(spark, trips):
    train, test = trips.where("SEQ_ID % 3 > 0"), trips.where("SEQ_ID % 3 = 0")
    spec = encoding.fit_design(train, ["x", "same"], ["c"])
    found = models.score(models.fit_pipeline(train, spec, "boosted"), test, keep=["target_spoilage"]).collect()
    rate = train.agg(F.avg("target_spoilage")).first()[0]

    def loss(forecasts):
        return -sum(math.log(p if y else 1 - p) for y, p in forecasts) / len(found)

    assert len(found) == test.count() and loss(found) < loss([(y, rate) for y, _ in found])
    with pytest.raises(ValueError):
        models.fit_pipeline(train.where("target_spoilage = 0"), spec, "boosted")


def test_boosted_trees_have_one_feature_per_category(spark, trips):
    """However many values a category has, each row stays as short as the list of model features."""
    rows = trips.withColumn("c", F.concat("c", F.col("SEQ_ID") % 50))
    spec = encoding.fit_design(rows, ["x", "same"], ["c"])
    model = models.fit_pipeline(rows, spec, "boosted", replace(DEFAULT_SETUP, boosted_trees=3))
    assert model.stages[-1].numFeatures == 3
    found = [r["feature"] for r in models.forest_importance(spark, model, spec).collect()]
    assert sorted(found) == ["cat__c", "num__same", "num__x"]


def test_simulated_costs_spread_as_the_risks_say(spark):
    costs = GridCosts(hold_options=(0, 5), delay_cost_per_min=10.0, disruption_cost=1000.0, hold_penalty_per_min2=1.0)
    rows = [(n, n % 11 / 10, 1.0 + n % 3, 0.02 * (n % 2), 5 * (n % 2)) for n in range(300)]
    table = spark.createDataFrame(rows, "SEQ_ID long, predicted_risk double, severity_proxy double, beta_proxy double, recommended_hold int")
    got = {r["policy"]: r for r in simulate_policies(table, costs).collect()}
    again = {r["policy"]: r for r in simulate_policies(table.repartition(3), costs).collect()}
    for policy, hold in (("No Hold", lambda h: 0), ("Always Hold 5", lambda h: 5), ("Model Recommended", lambda h: h)):
        mean = var = 0.0
        for _, p, severity, beta, advised in rows:
            h = hold(advised)
            q, loss = p * math.exp(-beta * h), 1000 * severity
            mean, var = mean + 10 * h + h * h + q * loss, var + q * (1 - q) * loss * loss
        r, sd = got[policy], math.sqrt(var)
        assert r["n_rows"] == 300 and abs(r["mean_cost"] - mean) < 0.16 * sd and r["sd_cost"] == pytest.approx(sd, rel=0.15)
        assert abs(r["p05_cost"] - mean + 1.645 * sd) < 0.4 * sd and abs(r["p95_cost"] - mean - 1.645 * sd) < 0.4 * sd
        assert tuple(again[policy])[2:] == pytest.approx(tuple(r)[2:])
    assert got["No Hold"]["beats_no_hold"] == 0 < got["Model Recommended"]["beats_no_hold"]
    empty = simulate_policies(table.limit(0), costs).collect()
    assert len(empty) == 3 and all(tuple(r)[1:] == (0, None, None, None, None, None) for r in empty)
