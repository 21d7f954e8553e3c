"""Hold-request jobs: validation with defaults, and recommendations from external scores.

Each function takes the session and the folder holding the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise import schema as S
from holdwise.functions.costs import grid_cost
from holdwise.operators import dedupe
from holdwise.operators.history import value_as_of
from holdwise.operators.requests import REJECTED_NEGATIVE, recommend, with_settings
from holdwise.plans import inputs
from holdwise.plans.outputs import write_parquet
from holdwise.settings import GridCosts
from holdwise.sources import tables

SCORE_MODEL = "logit_v1"


def validate_requests(spark: SparkSession, base: str) -> DataFrame:
    """One row per request with the settings used and a status; rejects go to a side table."""
    requests = dedupe.distinct_requests(tables.hold_requests(spark, base))
    checked = with_settings(requests).select(
        "request_id", "delay_used", "disruption_used", "max_hold_used", "n_options", "status"
    )
    checked = write_parquet(checked, "validated_requests")
    write_parquet(
        checked.where(F.col("status") == REJECTED_NEGATIVE).select(
            "request_id", F.col("status").alias("reason"), "max_hold_used"
        ),
        "rejected_requests",
    )
    return checked


def recommend_from_scores(spark: SparkSession, base: str) -> DataFrame:
    """Cheapest hold per request using the latest ``logit_v1`` score of its sequence."""
    requests = dedupe.distinct_requests(tables.hold_requests(spark, base))
    scores = inputs.latest(spark, base).where(F.col("model_name") == SCORE_MODEL).select(S.SEQ_ID, "p_spoilage")
    joined = requests.join(scores, S.SEQ_ID, "left")
    out = recommend(joined)
    return out.select(
        "request_id",
        S.SEQ_ID,
        "p_spoilage",
        "severity_proxy",
        "beta_proxy",
        "recommended_hold",
        "recommended_cost",
        "cost_no_hold",
        "status",
    )


def request_audit(spark: SparkSession, base: str) -> DataFrame:
    """The hold that each past request would have been advised, and what it then saved or cost.

    Only scores written by the time of the request count.  The actual cost of a hold is its grid
    cost with the outcome in place of the risk.
    """
    requests = dedupe.distinct_requests(tables.hold_requests(spark, base))
    scores = dedupe.usable_scores(tables.risk_scores(spark, base)).where(F.col("model_name") == SCORE_MODEL)
    known = value_as_of(requests, scores, S.SEQ_ID, "requested_at", "scored_at", "p_spoilage", "p_known")
    outcomes = inputs.clean_rows(spark, base, [S.OUTCOME_COL]).select(S.SEQ_ID, F.col(S.LABEL).alias("y_true"))
    advised = recommend(known, p="p_known").join(outcomes, S.SEQ_ID, "left")

    def actual(hold):
        proxies = F.col("y_true").cast("double"), F.col("beta_proxy"), F.col("severity_proxy")
        return grid_cost(*proxies, hold, F.col("delay_used"), F.col("disruption_used"), GridCosts().hold_penalty_per_min2)

    costs = {"actual_cost": actual(F.col("recommended_hold")), "actual_cost_no_hold": actual(F.lit(0))}
    return advised.withColumns(costs).select(
        "request_id", S.SEQ_ID, "requested_at", "p_known", "recommended_hold", "y_true", *costs,
        (F.col("actual_cost_no_hold") - F.col("actual_cost")).alias("saving"),
    )
