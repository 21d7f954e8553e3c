"""DuckDB SQL equivalents of the jobs: plain SQL stating what each job returns.

Each constant is a complete query over the landed tables registered as views under
their names (``trip_sequences``, ``risk_scores``, ``hold_requests``,
``risk_scenarios``, ``cost_cases``).  The queries share common table expressions that
restate the cleaning, ordering, splitting and scoring rules in plain SQL, so a job and
its SQL equivalent can be compared value by value.  Constants are double literals to keep
arithmetic in binary floating point, as the jobs do.
"""

from __future__ import annotations

WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"
TEST_SHARE = 0.2
TRAIN_FACTOR = repr(1.0 - TEST_SHARE)


def _d(x: float) -> str:
    return f"CAST({x!r} AS DOUBLE)"


def _num(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END)"


def _flag(cond: str) -> str:
    return f"(CASE WHEN {cond} THEN 1.0 ELSE 0.0 END)"


def _trim(c: str) -> str:
    return f"trim({c}, {WS})"


def _cat(c: str) -> str:
    v = _trim(c)
    return f"(CASE WHEN {v} IS NULL OR {v} IN ('', 'nan', 'None') THEN 'UNKNOWN' ELSE {v} END)"


NUMERIC8 = [
    "TOTAL_BLOCKED_HRS",
    "SEQ_CAL_DAYS",
    "SEQ_DUTY_DAYS",
    "SEQ_TTL_FLTTIME",
    "MIN_FLYTIME_PER_LEG",
    "MAX_LEGS_PER_DAY",
    "SEQ_TTL_LEGS",
    "LAYOVER",
]
EXTRA3 = ["TOTAL_SPOILED_HRS", "IN_SEQ_DHD", "MORETHAN2_321_LEGS"]
CATS = ["FLEET", "BASE", "DIVISION", "FLIGHT_PATTERN"]

DATE_PATTERN = "'[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?'"

# ---------------------------------------------------------------- shared CTEs

CURRENT_CTE = """current_rows AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY SEQ_ID ORDER BY LOAD_TS DESC) AS _rn
    FROM trip_sequences) WHERE _rn = 1)"""

PARSED_CTE = f"""parsed AS (
  SELECT *, CASE WHEN regexp_full_match({_trim('SEQ_SCHD_START_DT')}, {DATE_PATTERN})
                 THEN TRY_CAST({_trim('SEQ_SCHD_START_DT')} AS TIMESTAMP) END AS start_ts
  FROM current_rows)"""

CLEAN_CTE = f"""clean AS (
  SELECT SEQ_ID, start_ts, {_trim('SEQ_START')} AS SEQ_START, SEQ_START_HRS, SPOILAGE,
         CAST(CASE WHEN upper({_trim('SPOILAGE')}) = 'NOT SPOILED' THEN 0 ELSE 1 END AS INTEGER) AS target_spoilage,
         {', '.join(f'{_cat(c)} AS {c}' for c in CATS)},
         {', '.join(NUMERIC8 + EXTRA3)}, LOAD_TS,
         row_number() OVER (ORDER BY start_ts, SEQ_ID) - 1 AS row_pos
  FROM parsed WHERE start_ts IS NOT NULL)"""

MODELING_CTE = """modeling AS (
  SELECT *, CAST(month(start_ts) AS INTEGER) AS seq_month,
         CAST(isodow(start_ts) - 1 AS INTEGER) AS seq_dayofweek,
         CASE WHEN isnan(SEQ_START_HRS) THEN NULL ELSE SEQ_START_HRS END AS seq_start_hour,
         CAST(CASE WHEN isodow(start_ts) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
  FROM clean)"""

SPLIT_CTE = f"""split_rows AS (
  SELECT m.*, CASE WHEN row_pos < floor(CAST(n AS DOUBLE) * CAST({TRAIN_FACTOR} AS DOUBLE))
                   THEN 'train' ELSE 'test' END AS split
  FROM modeling m, (SELECT count(*) AS n FROM modeling))"""

LATEST_CTE = """latest AS (
  SELECT SEQ_ID, model_name, scored_at, p_spoilage FROM (
    SELECT *, row_number() OVER (PARTITION BY SEQ_ID, model_name ORDER BY scored_at DESC) AS _rn
    FROM risk_scores WHERE p_spoilage IS NOT NULL AND NOT isnan(p_spoilage)) WHERE _rn = 1)"""

SCORED_CTE = """scored AS (
  SELECT s.*, l.model_name, l.p_spoilage, s.target_spoilage AS y_true,
         CAST(CASE WHEN l.p_spoilage >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS pred_label
  FROM split_rows s JOIN latest l ON s.SEQ_ID = l.SEQ_ID)"""

PREP = [CURRENT_CTE, PARSED_CTE, CLEAN_CTE, MODELING_CTE, SPLIT_CTE]
SCORING = PREP + [LATEST_CTE, SCORED_CTE]


def _with(ctes: list[str], body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


def grid_severity_sql(hour: str = "seq_start_hour") -> str:
    legs = _num("SEQ_TTL_LEGS")
    return (
        f"(CAST(1.0 AS DOUBLE) + {_d(0.1)} * {legs} + {_d(0.03)} * {_num('SEQ_TTL_FLTTIME')}"
        f" + {_d(0.1)} * {_num('MAX_LEGS_PER_DAY')} + {_d(0.03)} * {_num('LAYOVER')}"
        f" + {_d(0.1)} * {_flag(f'{hour} <= 6 OR {hour} >= 20')}"
        f" + {_d(0.3)} * {_flag(f'{legs} >= 4')})"
    )


def grid_beta_sql(median: str) -> str:
    return (
        f"({_d(0.015)} + {_d(0.005)} * {_flag(_num('SEQ_TTL_LEGS') + ' >= 3')}"
        f" + {_d(0.005)} * {_flag(_num('MAX_LEGS_PER_DAY') + ' >= 3')}"
        f" + {_d(0.005)} * {_flag(_num('MIN_FLYTIME_PER_LEG') + ' <= ' + median)})"
    )


def _hr() -> str:
    return "(CASE WHEN SEQ_START_HRS IS NULL OR isnan(SEQ_START_HRS) THEN -1.0 ELSE SEQ_START_HRS END)"


BINARY_SEVERITY_EXPR = (
    "greatest(CAST(10.0 AS DOUBLE)"
    f" + {_d(2.0)} * {_num('SEQ_TTL_LEGS')} + {_d(1.2)} * {_num('TOTAL_BLOCKED_HRS')}"
    f" + {_d(2.0)} * {_num('TOTAL_SPOILED_HRS')} + {_d(0.8)} * {_num('SEQ_TTL_FLTTIME')}"
    f" + {_d(1.5)} * {_num('MAX_LEGS_PER_DAY')} + {_d(1.0)} * {_num('SEQ_DUTY_DAYS')}"
    f" + {_d(0.8)} * {_num('SEQ_CAL_DAYS')} + {_d(3.0)} * {_flag(_num('IN_SEQ_DHD') + ' > 0')}"
    f" + {_d(1.5)} * {_flag(_num('LAYOVER') + ' > 0')} + {_d(2.5)} * {_flag(_num('MORETHAN2_321_LEGS') + ' > 0')}"
    f" + {_d(2.0)} * {_flag(_hr() + ' >= 0 AND ' + _hr() + ' <= 6')}"
    f" + {_d(2.0)} * {_flag(_hr() + ' >= 20 AND ' + _hr() + ' <= 23')}, CAST(1.0 AS DOUBLE))"
)

BINARY_BETA_EXPR = (
    f"({_d(0.06)} + {_d(0.01)} * {_flag(_num('SEQ_TTL_LEGS') + ' >= 3')}"
    f" + {_d(0.01)} * {_flag(_num('TOTAL_BLOCKED_HRS') + ' >= 10')}"
    f" + {_d(0.01)} * {_flag(_num('MAX_LEGS_PER_DAY') + ' >= 3')}"
    f" + {_d(0.015)} * {_flag(_num('TOTAL_SPOILED_HRS') + ' > 0')}"
    f" + {_d(0.005)} * {_flag(_hr() + ' >= 0 AND ' + _hr() + ' <= 6')})"
)


def _cost(h: str, delay: str, disruption: str, p: str = "p", beta: str = "beta", sev: str = "sev") -> str:
    hh = f"CAST({h} AS DOUBLE)"
    return f"({hh} * {delay} + {p} * exp(-{beta} * {hh}) * {disruption} * {sev} + CAST(20.0 AS DOUBLE) * {hh} * {hh})"


# Grid decisions over logit_v1 test rows with the training_run case (holds 0, 5, 10, 15).
GRID_CTES = SCORING + [
    """tl AS (SELECT * FROM scored WHERE split = 'test' AND model_name = 'logit_v1')""",
    f"""tl_med AS (SELECT median({_num('MIN_FLYTIME_PER_LEG')}) AS med FROM tl)""",
    """train_case AS (SELECT delay_cost_per_min AS delay, disruption_cost AS disruption
                     FROM cost_cases WHERE case_name = 'training_run')""",
    f"""priced AS (
  SELECT tl.*, p_spoilage AS p, {grid_severity_sql()} AS sev, {grid_beta_sql('tl_med.med')} AS beta, delay, disruption
  FROM tl, tl_med, train_case)""",
    f"""costs AS (
  SELECT SEQ_ID, start_ts, BASE, p AS predicted_risk, sev AS severity_proxy, beta AS beta_proxy,
         {_cost(0, 'delay', 'disruption')} AS cost_hold_0, {_cost(5, 'delay', 'disruption')} AS cost_hold_5,
         {_cost(10, 'delay', 'disruption')} AS cost_hold_10, {_cost(15, 'delay', 'disruption')} AS cost_hold_15
  FROM priced)""",
    """decisions AS (
  SELECT *, CAST(CASE WHEN cost_hold_0 <= cost_hold_5 AND cost_hold_0 <= cost_hold_10 AND cost_hold_0 <= cost_hold_15 THEN 0
                 WHEN cost_hold_5 <= cost_hold_10 AND cost_hold_5 <= cost_hold_15 THEN 5
                 WHEN cost_hold_10 <= cost_hold_15 THEN 10 ELSE 15 END AS INTEGER) AS recommended_hold,
         least(cost_hold_0, cost_hold_5, cost_hold_10, cost_hold_15) AS recommended_cost,
         cost_hold_0 AS cost_no_hold,
         cost_hold_0 - least(cost_hold_0, cost_hold_5, cost_hold_10, cost_hold_15) AS expected_benefit_vs_no_hold
  FROM costs)""",
]

SWEEP_CTES = GRID_CTES[: len(SCORING) + 2] + [
    f"""sweep AS (
  SELECT c.disruption_cost, x.SEQ_ID,
         {_cost(0, 'c.delay_cost_per_min', 'c.disruption_cost')} AS c0, {_cost(5, 'c.delay_cost_per_min', 'c.disruption_cost')} AS c5,
         {_cost(10, 'c.delay_cost_per_min', 'c.disruption_cost')} AS c10, {_cost(15, 'c.delay_cost_per_min', 'c.disruption_cost')} AS c15
  FROM (SELECT tl.*, p_spoilage AS p, {grid_severity_sql()} AS sev, {grid_beta_sql('tl_med.med')} AS beta FROM tl, tl_med) x,
       (SELECT * FROM cost_cases WHERE case_name LIKE 'sweep\\_%' ESCAPE '\\' OR case_name LIKE 'stress\\_%' ESCAPE '\\') c)""",
    """sweep_best AS (
  SELECT disruption_cost, SEQ_ID,
         CASE WHEN c0 <= c5 AND c0 <= c10 AND c0 <= c15 THEN 0 WHEN c5 <= c10 AND c5 <= c15 THEN 5
              WHEN c10 <= c15 THEN 10 ELSE 15 END AS h,
         c0 - least(c0, c5, c10, c15) AS benefit
  FROM sweep)""",
]

BINARY_CTES = SCORING + [
    f"""fx AS (SELECT *, p_spoilage AS p, {BINARY_SEVERITY_EXPR} AS sev, {BINARY_BETA_EXPR} AS beta
           FROM scored WHERE split = 'test' AND model_name = 'forest_v1')""",
    """binary_rows AS (
  SELECT SEQ_ID, y_true, p_spoilage, pred_label, sev AS severity_proxy, beta AS beta_hold_effect,
         p * exp(-beta * CAST(5.0 AS DOUBLE)) AS p_spoilage_hold_5,
         p * sev AS expected_cost_no_hold,
         CAST(5.0 AS DOUBLE) * CAST(1.0 AS DOUBLE) + p * exp(-beta * CAST(5.0 AS DOUBLE)) * sev AS expected_cost_hold_5
  FROM fx)""",
    """binary_full AS (
  SELECT *, expected_cost_no_hold - expected_cost_hold_5 AS benefit_hold_5,
         CAST(CASE WHEN expected_cost_no_hold - expected_cost_hold_5 > 0 THEN 1 ELSE 0 END AS INTEGER) AS recommend_hold_5
  FROM binary_rows)""",
]

THRESH_CTES = SCORING + [
    """evalrows AS (SELECT * FROM scored WHERE split = 'test')""",
    """agg AS (SELECT model_name, p_spoilage AS score, sum(y_true) AS pos, sum(1 - y_true) AS neg
           FROM evalrows GROUP BY model_name, p_spoilage)""",
    """th AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w - 1 AS k,
         sum(pos) OVER (PARTITION BY model_name) AS P, sum(neg) OVER (PARTITION BY model_name) AS N,
         count(*) OVER (PARTITION BY model_name) AS m
  FROM agg WINDOW w AS (PARTITION BY model_name ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))""",
]

# ---------------------------------------------------------------- the queries

CURRENT_SEQUENCES = _with([CURRENT_CTE], "SELECT * FROM current_rows")
PARSE_DATES = _with([CURRENT_CTE, PARSED_CTE], f"SELECT SEQ_ID, start_ts, {_trim('SEQ_START')} AS SEQ_START FROM parsed")
CREATE_TARGET = _with(
    [CURRENT_CTE],
    f"SELECT SEQ_ID, SPOILAGE, CAST(CASE WHEN upper({_trim('SPOILAGE')}) = 'NOT SPOILED' THEN 0 ELSE 1 END AS INTEGER) AS target_spoilage FROM current_rows",
)
DROP_UNDATED = _with([CURRENT_CTE, PARSED_CTE], "SELECT SEQ_ID, start_ts FROM parsed WHERE start_ts IS NOT NULL")
CLEAN_CATEGORIES = _with([CURRENT_CTE], "SELECT SEQ_ID, " + ", ".join(f"{_cat(c)} AS {c}" for c in CATS) + " FROM current_rows")
NORMALIZE_START_HOUR = _with(
    [CURRENT_CTE],
    f"""SELECT SEQ_ID, SEQ_START, CAST(CASE WHEN h BETWEEN 0 AND 23 THEN h END AS INTEGER) AS start_hour FROM (
  SELECT SEQ_ID, SEQ_START,
    CASE WHEN v IS NULL THEN NULL
         WHEN strpos(v, ':') > 0 THEN
           CASE WHEN regexp_full_match(split_part(v, ':', 1), '[+-]?[0-9]+') THEN TRY_CAST(split_part(v, ':', 1) AS INTEGER) END
         WHEN length(d) >= 3 THEN TRY_CAST(left(d, length(d) - 2) AS INTEGER)
         WHEN length(d) > 0 THEN TRY_CAST(d AS INTEGER) END AS h
  FROM (SELECT SEQ_ID, SEQ_START, {_trim('SEQ_START')} AS v,
               regexp_replace({_trim('SEQ_START')}, '[^0-9]', '', 'g') AS d FROM current_rows))""",
)
COERCE_NUMERIC = _with([CURRENT_CTE], "SELECT SEQ_ID, " + ", ".join(f"{_num(c)} AS {c}" for c in NUMERIC8 + EXTRA3) + " FROM current_rows")
PREPROCESS = _with(PREP[:3], "SELECT * FROM clean")
CALENDAR_FEATURES = _with(PREP[:4], "SELECT SEQ_ID, seq_month, seq_dayofweek, is_weekend FROM modeling")
MODELING_TABLE = _with(PREP[:4], "SELECT * FROM modeling")
SELECT_FEATURES = _with(
    PREP[:4],
    "SELECT SEQ_ID, " + ", ".join(CATS + NUMERIC8) + ", seq_month, seq_dayofweek, seq_start_hour, is_weekend, target_spoilage FROM modeling",
)
SORT_BY_TIME = _with(PREP[:3], "SELECT SEQ_ID, start_ts, row_pos FROM clean")
TIME_SPLIT = _with(PREP, "SELECT SEQ_ID, row_pos, split FROM split_rows")
STAGE_COUNTS = _with(
    PREP,
    """SELECT 'raw' AS stage, (SELECT count(*) FROM trip_sequences) AS n_rows
UNION ALL SELECT 'current', (SELECT count(*) FROM current_rows)
UNION ALL SELECT 'clean', (SELECT count(*) FROM clean)
UNION ALL SELECT 'modeling', (SELECT count(*) FROM modeling)
UNION ALL SELECT 'train', (SELECT count(*) FROM split_rows WHERE split = 'train')
UNION ALL SELECT 'test', (SELECT count(*) FROM split_rows WHERE split = 'test')""",
)
TARGET_DISTRIBUTION = _with(
    PREP[:4],
    """SELECT target_spoilage AS label, count(*) AS count,
       CAST(count(*) AS DOUBLE) / CAST((SELECT count(*) FROM modeling) AS DOUBLE) AS share
FROM modeling GROUP BY target_spoilage""",
)
LEAKAGE_PROFILE = _with(
    PREP[:3],
    """SELECT SPOILAGE, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, median(v) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT SPOILAGE, CASE WHEN isnan(TOTAL_SPOILED_HRS) THEN NULL ELSE TOTAL_SPOILED_HRS END AS v
      FROM clean WHERE SPOILAGE IS NOT NULL)
GROUP BY SPOILAGE""",
)
FIRST_OUTCOMES = _with(PREP[:3], "SELECT row_pos, SEQ_ID, SPOILAGE, TOTAL_SPOILED_HRS FROM clean WHERE row_pos < 5")
SPOILAGE_RATE_BY_MONTH = _with(
    PREP[:4],
    """SELECT CAST(date_trunc('month', start_ts) AS DATE) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE target_spoilage = 1) AS n_spoiled,
       CAST(count(*) FILTER (WHERE target_spoilage = 1) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS spoil_rate
FROM modeling GROUP BY 1""",
)
LATEST_SCORES = _with([LATEST_CTE], "SELECT * FROM latest")
ATTACH_SCORES = _with(SCORING, "SELECT SEQ_ID, model_name, split, y_true, p_spoilage, pred_label FROM scored")
THRESHOLD_LABEL = _with(
    [LATEST_CTE],
    "SELECT SEQ_ID, model_name, p_spoilage, CAST(CASE WHEN p_spoilage >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS pred_label FROM latest",
)
GRID_SEVERITY = _with(PREP[:4], f"SELECT SEQ_ID, {grid_severity_sql()} AS severity_proxy FROM modeling")
GRID_BETA = _with(
    PREP[:4] + [f"med AS (SELECT median({_num('MIN_FLYTIME_PER_LEG')}) AS med FROM modeling)"],
    f"SELECT SEQ_ID, {grid_beta_sql('med.med')} AS beta_proxy FROM modeling, med",
)
BINARY_SEVERITY = _with(PREP[:4], f"SELECT SEQ_ID, {BINARY_SEVERITY_EXPR} AS severity_proxy FROM modeling")
BINARY_BETA = _with(PREP[:4], f"SELECT SEQ_ID, {BINARY_BETA_EXPR} AS beta_hold_effect FROM modeling")
RISK_AFTER_HOLD = _with(
    GRID_CTES[: len(SCORING) + 2],
    f"""SELECT SEQ_ID, CAST(h AS INTEGER) AS hold, beta AS beta_proxy, p_spoilage * exp(-beta * CAST(h AS DOUBLE)) AS risk_after_hold
FROM (SELECT tl.*, {grid_beta_sql('tl_med.med')} AS beta FROM tl, tl_med), (SELECT unnest([0, 5, 10, 15]) AS h)""",
)
COST_GRID = _with(GRID_CTES, "SELECT SEQ_ID, cost_hold_0, cost_hold_5, cost_hold_10, cost_hold_15 FROM decisions")
BEST_HOLD = _with(
    GRID_CTES, "SELECT SEQ_ID, recommended_hold, recommended_cost, cost_no_hold, expected_benefit_vs_no_hold FROM decisions"
)
DECISION_TABLE = _with(
    GRID_CTES,
    """SELECT SEQ_ID, predicted_risk, severity_proxy, beta_proxy, cost_hold_0, cost_hold_5, cost_hold_10, cost_hold_15,
       recommended_hold, recommended_cost, cost_no_hold, expected_benefit_vs_no_hold FROM decisions""",
)
FIRST_DECISIONS = _with(
    GRID_CTES,
    """SELECT CAST(row_number() OVER (ORDER BY start_ts, SEQ_ID) AS INTEGER) AS pos, SEQ_ID, predicted_risk, severity_proxy,
       beta_proxy, cost_hold_0, cost_hold_5, cost_hold_10, cost_hold_15, recommended_hold, expected_benefit_vs_no_hold
FROM decisions ORDER BY start_ts, SEQ_ID LIMIT 10""",
)
HOLD_DISTRIBUTION = _with(
    GRID_CTES,
    """SELECT recommended_hold, count(*) AS n_rows, (SELECT avg(expected_benefit_vs_no_hold) FROM decisions) AS avg_benefit
FROM decisions GROUP BY recommended_hold""",
)
POLICY_COMPARISON = _with(
    GRID_CTES,
    """SELECT 'No Hold' AS policy, avg(cost_hold_0) AS avg_expected_cost FROM decisions
UNION ALL SELECT 'Always Hold 5', avg(cost_hold_5) FROM decisions
UNION ALL SELECT 'Model Recommended', avg(recommended_cost) FROM decisions""",
)
HOLD_RATE_BY_MONTH = _with(
    GRID_CTES,
    """SELECT CAST(date_trunc('month', start_ts) AS DATE) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE recommended_hold > 0) AS n_hold, avg(expected_benefit_vs_no_hold) AS avg_benefit,
       CAST(count(*) FILTER (WHERE recommended_hold > 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS hold_rate
FROM decisions GROUP BY 1""",
)
BENEFIT_BY_BASE = _with(
    GRID_CTES,
    """SELECT BASE, count(*) AS n_rows, count(*) FILTER (WHERE recommended_hold > 0) AS n_hold,
       sum(expected_benefit_vs_no_hold) AS total_benefit, avg(expected_benefit_vs_no_hold) AS avg_benefit
FROM decisions GROUP BY BASE""",
)
POLICY_COMPARISON_BY_MODEL = _with(
    SCORING
    + [
        "t AS (SELECT * FROM scored WHERE split = 'test')",
        f"meds AS (SELECT model_name, median({_num('MIN_FLYTIME_PER_LEG')}) AS med FROM t GROUP BY model_name)",
        """train_case AS (SELECT delay_cost_per_min AS delay, disruption_cost AS disruption
                     FROM cost_cases WHERE case_name = 'training_run')""",
        f"""pm AS (SELECT t.model_name, t.p_spoilage AS p, {grid_severity_sql()} AS sev, {grid_beta_sql('meds.med')} AS beta, delay, disruption
               FROM t JOIN meds ON t.model_name = meds.model_name, train_case)""",
        f"""cm AS (SELECT model_name, {_cost(0, 'delay', 'disruption')} AS c0, {_cost(5, 'delay', 'disruption')} AS c5,
                      {_cost(10, 'delay', 'disruption')} AS c10, {_cost(15, 'delay', 'disruption')} AS c15 FROM pm)""",
    ],
    """SELECT model_name, 'No Hold' AS policy, count(*) AS n_rows, avg(c0) AS avg_expected_cost FROM cm GROUP BY model_name
UNION ALL SELECT model_name, 'Always Hold 5', count(*), avg(c5) FROM cm GROUP BY model_name
UNION ALL SELECT model_name, 'Model Recommended', count(*), avg(least(c0, c5, c10, c15)) FROM cm GROUP BY model_name""",
)
SENSITIVITY_SUMMARY = _with(
    SWEEP_CTES,
    """SELECT disruption_cost, count(*) FILTER (WHERE h = 0) AS n_hold_0, count(*) FILTER (WHERE h = 5) AS n_hold_5,
       count(*) FILTER (WHERE h = 10) AS n_hold_10, count(*) FILTER (WHERE h = 15) AS n_hold_15,
       avg(benefit) AS avg_benefit, avg(CAST(h AS DOUBLE)) AS avg_recommended_hold
FROM sweep_best GROUP BY disruption_cost""",
)
HOLD_SHARES = _with(
    SWEEP_CTES,
    """SELECT disruption_cost,
       CAST(count(*) FILTER (WHERE h = 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS hold_0_pct,
       CAST(count(*) FILTER (WHERE h = 5) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS hold_5_pct,
       CAST(count(*) FILTER (WHERE h = 10) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS hold_10_pct,
       CAST(count(*) FILTER (WHERE h = 15) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS hold_15_pct
FROM sweep_best GROUP BY disruption_cost""",
)
STACKED_SHARES = _with(
    SWEEP_CTES
    + [
        """shares AS (SELECT disruption_cost, hold, CAST(count(*) FILTER (WHERE h = hold) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS share
                   FROM sweep_best, (SELECT unnest([0, 5, 10, 15]) AS hold) GROUP BY disruption_cost, hold)"""
    ],
    """SELECT disruption_cost, CAST(hold AS INTEGER) AS hold, share,
       coalesce(sum(share) OVER (PARTITION BY disruption_cost ORDER BY hold ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS lower,
       coalesce(sum(share) OVER (PARTITION BY disruption_cost ORDER BY hold ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) + share AS upper
FROM shares""",
)
COST_CURVE = _with(
    GRID_CTES[: len(SCORING) + 2]
    + [
        """req_case AS (SELECT delay_cost_per_min AS delay, disruption_cost AS disruption
                   FROM cost_cases WHERE case_name = 'request_default')""",
        f"""curve AS (SELECT SEQ_ID, h, {_cost('h', 'delay', 'disruption')} AS cost
  FROM (SELECT tl.*, p_spoilage AS p, {grid_severity_sql()} AS sev, {grid_beta_sql('tl_med.med')} AS beta FROM tl, tl_med),
       req_case, (SELECT unnest(range(0, 16)) AS h))""",
    ],
    """SELECT SEQ_ID, CAST(h AS INTEGER) AS hold, cost,
       h = first_value(h) OVER (PARTITION BY SEQ_ID ORDER BY cost, h) AS is_optimal
FROM curve""",
)
BINARY_DECISION = _with(BINARY_CTES, "SELECT * FROM binary_full")
DECISION_SUMMARY = _with(
    BINARY_CTES,
    """SELECT count(*) AS n_test, avg(p_spoilage) AS avg_p_spoilage, avg(severity_proxy) AS avg_severity_proxy,
       avg(expected_cost_no_hold) AS avg_expected_cost_no_hold, avg(expected_cost_hold_5) AS avg_expected_cost_hold_5,
       avg(CAST(recommend_hold_5 AS DOUBLE)) AS hold_5_recommend_rate, sum(benefit_hold_5) AS total_benefit_hold_5
FROM binary_full""",
)
FLAT_RISK_COSTS = _with(
    GRID_CTES[: len(SCORING) + 1],
    """SELECT SEQ_ID, CAST(5000.0 AS DOUBLE) * p_spoilage + CAST(100.0 AS DOUBLE) * CAST(0.0 AS DOUBLE) AS cost_hold_0,
       CAST(5000.0 AS DOUBLE) * p_spoilage + CAST(100.0 AS DOUBLE) * CAST(3.0 AS DOUBLE) AS cost_hold_3,
       CAST(5000.0 AS DOUBLE) * p_spoilage + CAST(100.0 AS DOUBLE) * CAST(5.0 AS DOUBLE) AS cost_hold_5,
       CAST(5000.0 AS DOUBLE) * p_spoilage + CAST(100.0 AS DOUBLE) * CAST(10.0 AS DOUBLE) AS cost_hold_10,
       0 AS best_hold FROM tl""",
)
SCENARIO_ACTIONS = """SELECT scenario_id,
  CASE WHEN expected_delay_cost_if_hold IS NULL OR predicted_spoilage_prob * expected_disruption_cost_if_no_hold IS NULL THEN NULL
       WHEN expected_delay_cost_if_hold < predicted_spoilage_prob * expected_disruption_cost_if_no_hold THEN 'HOLD'
       ELSE 'NO_HOLD' END AS action,
  expected_delay_cost_if_hold AS hold_cost,
  predicted_spoilage_prob * expected_disruption_cost_if_no_hold AS no_hold_cost
FROM risk_scenarios"""
VALIDATE_REQUESTS = """SELECT request_id, coalesce(delay_cost_per_min, 100.0) AS delay_used,
  coalesce(disruption_cost, 3000.0) AS disruption_used, coalesce(max_hold, 15) AS max_hold_used,
  CAST(CASE WHEN coalesce(max_hold, 15) >= 0 THEN coalesce(max_hold, 15) + 1 ELSE 0 END AS INTEGER) AS n_options,
  CASE WHEN coalesce(max_hold, 15) >= 0 THEN 'ok' ELSE 'rejected_negative_max_hold' END AS status
FROM (SELECT DISTINCT * FROM hold_requests)"""
REQUEST_DEDUPE = "SELECT DISTINCT * FROM hold_requests"
RECOMMEND_FROM_SCORES = _with(
    [
        LATEST_CTE,
        """rq AS (SELECT r.*, l.p_spoilage AS p, coalesce(r.delay_cost_per_min, 100.0) AS delay,
                      coalesce(r.disruption_cost, 3000.0) AS disruption, coalesce(r.max_hold, 15) AS mh
               FROM (SELECT DISTINCT * FROM hold_requests) r
               LEFT JOIN (SELECT * FROM latest WHERE model_name = 'logit_v1') l ON r.SEQ_ID = l.SEQ_ID)""",
        f"""rq2 AS (SELECT *, {grid_severity_sql()} AS sev,
                      ({_d(0.015)} + {_d(0.005)} * {_flag(_num('SEQ_TTL_LEGS') + ' >= 3')}
                       + {_d(0.005)} * {_flag(_num('MAX_LEGS_PER_DAY') + ' >= 3')} + {_d(0.005)} * 1.0) AS beta FROM rq)""",
        f"""opts AS (SELECT request_id, h, {_cost('h', 'delay', 'disruption')} AS cost
                 FROM rq2, LATERAL (SELECT unnest(range(0, mh + 1)) AS h) WHERE p IS NOT NULL AND mh >= 0)""",
        """best AS (SELECT request_id, arg_min(h, (cost, h)) AS h, min(cost) AS cost,
                        min(cost) FILTER (WHERE h = 0) AS c0 FROM opts GROUP BY request_id)""",
    ],
    """SELECT r.request_id, r.SEQ_ID, r.p AS p_spoilage, r.sev AS severity_proxy, r.beta AS beta_proxy,
       CAST(b.h AS INTEGER) AS recommended_hold, b.cost AS recommended_cost, b.c0 AS cost_no_hold,
       CASE WHEN b.request_id IS NULL THEN 'rejected' ELSE 'ok' END AS status
FROM rq2 r LEFT JOIN best b ON r.request_id = b.request_id""",
)
ROC_AUC = _with(
    THRESH_CTES,
    """SELECT model_name, CAST(max(P) + max(N) AS BIGINT) AS n_rows, CAST(max(P) AS BIGINT) AS n_pos,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos / 2.0)) / (CAST(max(P) AS DOUBLE) * CAST(max(N) AS DOUBLE)) END AS roc_auc
FROM th GROUP BY model_name""",
)
AVERAGE_PRECISION = _with(
    THRESH_CTES,
    """SELECT model_name, CASE WHEN max(P) > 0 THEN sum((CAST(pos AS DOUBLE) / CAST(P AS DOUBLE)) * (CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE))) END AS pr_auc
FROM th GROUP BY model_name""",
)
CONFUSION_MATRIX = _with(
    SCORING,
    """SELECT model_name, count(*) FILTER (WHERE y_true = 0 AND pred_label = 0) AS tn,
       count(*) FILTER (WHERE y_true = 0 AND pred_label = 1) AS fp,
       count(*) FILTER (WHERE y_true = 1 AND pred_label = 0) AS fn,
       count(*) FILTER (WHERE y_true = 1 AND pred_label = 1) AS tp
FROM scored WHERE split = 'test' GROUP BY model_name""",
)
ROC_POINTS = _with(
    THRESH_CTES
    + [
        """linked AS (SELECT *, lead(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS npos,
                         lead(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS nneg FROM th)""",
        """kept AS (SELECT * FROM linked WHERE NOT (k > 0 AND k < m - 1 AND npos = pos AND nneg = neg))""",
    ],
    """SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS INTEGER) AS step, score AS threshold,
       CASE WHEN N > 0 THEN CAST(fp AS DOUBLE) / CAST(N AS DOUBLE) END AS fpr,
       CASE WHEN P > 0 THEN CAST(tp AS DOUBLE) / CAST(P AS DOUBLE) END AS tpr FROM kept
UNION ALL
SELECT DISTINCT model_name, 0, CAST('inf' AS DOUBLE), CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END FROM th""",
)
PR_POINTS = _with(
    THRESH_CTES,
    """SELECT model_name, CAST(m - 1 - k AS INTEGER) AS step, score AS threshold,
       CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE) AS precision,
       CASE WHEN P > 0 THEN CAST(tp AS DOUBLE) / CAST(P AS DOUBLE) END AS recall FROM th
UNION ALL
SELECT DISTINCT model_name, CAST(m AS INTEGER), CAST(NULL AS DOUBLE), 1.0, 0.0 FROM th""",
)
ROC_AUC_BY_MONTH = _with(
    SCORING
    + [
        """agg AS (SELECT model_name, CAST(date_trunc('month', start_ts) AS DATE) AS month, p_spoilage AS score,
                      sum(y_true) AS pos, sum(1 - y_true) AS neg
               FROM scored WHERE split = 'test' GROUP BY 1, 2, 3)""",
        """th AS (SELECT *, sum(pos) OVER w AS tp, sum(pos) OVER (PARTITION BY model_name, month) AS P,
                     sum(neg) OVER (PARTITION BY model_name, month) AS N
              FROM agg WINDOW w AS (PARTITION BY model_name, month ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))""",
    ],
    """SELECT model_name, month, CAST(max(P) + max(N) AS BIGINT) AS n_rows, CAST(max(P) AS BIGINT) AS n_pos,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos / 2.0)) / (CAST(max(P) AS DOUBLE) * CAST(max(N) AS DOUBLE)) END AS roc_auc
FROM th GROUP BY model_name, month""",
)
IMPUTE_MEDIAN = _with(
    PREP
    + [
        "tr AS (SELECT * FROM split_rows WHERE split = 'train')",
        "lng AS (SELECT feature, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM tr UNPIVOT INCLUDE NULLS (v FOR feature IN ("
        + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC8)
        + ", CAST(seq_month AS DOUBLE) AS seq_month, CAST(seq_dayofweek AS DOUBLE) AS seq_dayofweek, "
        "CAST(seq_start_hour AS DOUBLE) AS seq_start_hour, CAST(is_weekend AS DOUBLE) AS is_weekend)))",
    ],
    "SELECT feature, median(v) AS fill_value, count(v) AS n_values FROM lng GROUP BY feature",
)
IMPUTE_MODE = _with(
    PREP
    + [
        "tr AS (SELECT * FROM split_rows WHERE split = 'train')",
        "lng AS (SELECT feature, v FROM tr UNPIVOT (v FOR feature IN (" + ", ".join(CATS) + ")))",
        "cnt AS (SELECT feature, v, count(*) AS n FROM lng GROUP BY feature, v)",
    ],
    "SELECT feature, arg_min(v, (-n, v)) AS fill_value, max(n) AS n_rows FROM cnt GROUP BY feature",
)
ONE_HOT = _with(
    PREP
    + [
        "tr AS (SELECT * FROM split_rows WHERE split = 'train')",
        "lng AS (SELECT feature, v FROM tr UNPIVOT (v FOR feature IN (" + ", ".join(CATS) + ")))",
    ],
    """SELECT feature, v AS category, CAST(row_number() OVER (PARTITION BY feature ORDER BY v) - 1 AS INTEGER) AS slot, n_rows
FROM (SELECT feature, v, count(*) AS n_rows FROM lng GROUP BY feature, v)""",
)
CLASS_WEIGHTS = _with(
    PREP + ["tr AS (SELECT * FROM split_rows WHERE split = 'train')"],
    """SELECT target_spoilage AS label, count(*) AS n_rows,
       CAST((SELECT count(*) FROM tr) AS DOUBLE) / (2.0 * CAST(count(*) AS DOUBLE)) AS weight
FROM tr GROUP BY target_spoilage""",
)

EVAL_CTES = SCORING + [
    """agg2 AS (SELECT model_name, split, p_spoilage AS score, sum(y_true) AS pos, sum(1 - y_true) AS neg
             FROM scored GROUP BY model_name, split, p_spoilage)""",
    """th2 AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY model_name, split) AS P, sum(neg) OVER (PARTITION BY model_name, split) AS N
  FROM agg2 WINDOW w AS (PARTITION BY model_name, split ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))""",
    """areas2 AS (
  SELECT model_name, split,
         CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos / 2.0)) / (CAST(max(P) AS DOUBLE) * CAST(max(N) AS DOUBLE)) END AS roc,
         CASE WHEN max(P) > 0 THEN sum((CAST(pos AS DOUBLE) / CAST(P AS DOUBLE)) * (CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE))) END AS ap
  FROM th2 GROUP BY model_name, split)""",
    """cm AS (
  SELECT model_name, count(*) FILTER (WHERE y_true = 0 AND pred_label = 0) AS tn,
         count(*) FILTER (WHERE y_true = 0 AND pred_label = 1) AS fp,
         count(*) FILTER (WHERE y_true = 1 AND pred_label = 0) AS fn,
         count(*) FILTER (WHERE y_true = 1 AND pred_label = 1) AS tp
  FROM scored WHERE split = 'test' GROUP BY model_name)""",
]
EVALUATE_CLASSIFIER = _with(
    EVAL_CTES,
    """SELECT m.model_name,
       max(a.roc) FILTER (WHERE a.split = 'train') AS train_roc_auc, max(a.roc) FILTER (WHERE a.split = 'test') AS test_roc_auc,
       max(a.ap) FILTER (WHERE a.split = 'train') AS train_pr_auc, max(a.ap) FILTER (WHERE a.split = 'test') AS test_pr_auc,
       coalesce(max(c.tn), 0) AS test_tn, coalesce(max(c.fp), 0) AS test_fp,
       coalesce(max(c.fn), 0) AS test_fn, coalesce(max(c.tp), 0) AS test_tp
FROM (SELECT DISTINCT model_name FROM scored) m
LEFT JOIN areas2 a ON a.model_name = m.model_name LEFT JOIN cm c ON c.model_name = m.model_name
GROUP BY m.model_name""",
)


def _ratio_sql(num: str, den: str) -> str:
    return f"coalesce(CASE WHEN ({den}) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END, 0.0)"


def _f1_sql(p: str, r: str) -> str:
    return f"(CASE WHEN ({p}) + ({r}) <> 0 THEN 2.0 * ({p}) * ({r}) / (({p}) + ({r})) ELSE 0.0 END)"


_P0, _R0 = _ratio_sql("tn", "tn + fn"), _ratio_sql("tn", "tn + fp")
_P1, _R1 = _ratio_sql("tp", "tp + fp"), _ratio_sql("tp", "tp + fn")
_F0, _F1 = _f1_sql(_P0, _R0), _f1_sql(_P1, _R1)
CLASSIFICATION_REPORT = _with(
    EVAL_CTES
    + [
        f"""pr AS (SELECT model_name, tn, fp, fn, tp, tn + fp + fn + tp AS n, tn + fp AS s0, tp + fn AS s1,
                  {_P0} AS p0, {_R0} AS r0, {_F0} AS f0, {_P1} AS p1, {_R1} AS r1, {_F1} AS f1,
                  {_ratio_sql('tn + tp', 'tn + fp + fn + tp')} AS acc FROM cm)"""
    ],
    """SELECT model_name, '0' AS entry, p0 AS precision, r0 AS recall, f0 AS f1_score, s0 AS support FROM pr
UNION ALL SELECT model_name, '1', p1, r1, f1, s1 FROM pr
UNION ALL SELECT model_name, 'accuracy', acc, acc, acc, n FROM pr
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2.0, (r0 + r1) / 2.0, (f0 + f1) / 2.0, n FROM pr
UNION ALL SELECT model_name, 'weighted avg',
       coalesce(CASE WHEN n <> 0 THEN (p0 * s0 + p1 * s1) / n END, 0.0),
       coalesce(CASE WHEN n <> 0 THEN (r0 * s0 + r1 * s1) / n END, 0.0),
       coalesce(CASE WHEN n <> 0 THEN (f0 * s0 + f1 * s1) / n END, 0.0), n FROM pr""",
)
MODEL_COMPARISON = _with(
    SCORING
    + [
        """common AS (SELECT SEQ_ID FROM scored WHERE split = 'test' GROUP BY SEQ_ID
                   HAVING count(DISTINCT model_name) = (SELECT count(DISTINCT model_name) FROM risk_scores))""",
        """agg AS (SELECT model_name, p_spoilage AS score, sum(y_true) AS pos, sum(1 - y_true) AS neg
               FROM scored WHERE split = 'test' AND SEQ_ID IN (SELECT SEQ_ID FROM common) GROUP BY model_name, p_spoilage)""",
        """th AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
                     sum(pos) OVER (PARTITION BY model_name) AS P, sum(neg) OVER (PARTITION BY model_name) AS N
              FROM agg WINDOW w AS (PARTITION BY model_name ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))""",
        """ar AS (SELECT model_name, CAST(max(P) + max(N) AS BIGINT) AS n_common,
                     CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos / 2.0)) / (CAST(max(P) AS DOUBLE) * CAST(max(N) AS DOUBLE)) END AS roc_auc,
                     CASE WHEN max(P) > 0 THEN sum((CAST(pos AS DOUBLE) / CAST(P AS DOUBLE)) * (CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE))) END AS pr_auc
              FROM th GROUP BY model_name)""",
    ],
    "SELECT *, CAST(rank() OVER (ORDER BY roc_auc DESC NULLS LAST) AS INTEGER) AS auc_rank FROM ar",
)
STANDARDIZE = _with(
    PREP
    + [
        "tr AS (SELECT * FROM split_rows WHERE split = 'train')",
        "lng AS (SELECT rid, feature, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM (SELECT row_number() OVER () AS rid, * FROM tr) UNPIVOT INCLUDE NULLS (v FOR feature IN ("
        + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC8)
        + ", CAST(seq_month AS DOUBLE) AS seq_month, CAST(seq_dayofweek AS DOUBLE) AS seq_dayofweek, "
        "CAST(seq_start_hour AS DOUBLE) AS seq_start_hour, CAST(is_weekend AS DOUBLE) AS is_weekend)))",
        "fills AS (SELECT feature, median(v) AS fill FROM lng GROUP BY feature HAVING count(v) > 0)",
    ],
    """SELECT l.feature, avg(coalesce(l.v, f.fill)) AS mean,
       CASE WHEN stddev_pop(coalesce(l.v, f.fill)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(l.v, f.fill)) END AS scale
FROM lng l JOIN fills f ON l.feature = f.feature GROUP BY l.feature""",
)


CALIBRATION_BY_BIN = _with(
    SCORING,
    """SELECT model_name, bin, CAST(bin AS DOUBLE) / 10.0 AS lower, CAST(bin + 1 AS DOUBLE) / 10.0 AS upper,
       count(*) AS n_rows, sum(y_true) AS n_spoiled, avg(p_spoilage) AS mean_predicted,
       CAST(sum(y_true) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS observed_rate
FROM (SELECT *, CAST(least(greatest(floor(p_spoilage * 10.0), 0), 9) AS INTEGER) AS bin FROM scored WHERE split = 'test')
GROUP BY model_name, bin""",
)
_DESIGN_NUMERIC = NUMERIC8 + ["seq_month", "seq_dayofweek", "seq_start_hour", "is_weekend"]
ASSEMBLE_FEATURES = _with(
    PREP
    + [
        "nl AS (SELECT SEQ_ID, split, feature, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM (SELECT SEQ_ID, split, "
        + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _DESIGN_NUMERIC)
        + " FROM split_rows) UNPIVOT INCLUDE NULLS (v FOR feature IN (" + ", ".join(_DESIGN_NUMERIC) + ")))",
        "fills AS (SELECT feature, median(v) AS fill FROM nl WHERE split = 'train' GROUP BY feature HAVING count(v) > 0)",
        """scales AS (SELECT l.feature, avg(coalesce(l.v, f.fill)) AS mean,
                  CASE WHEN stddev_pop(coalesce(l.v, f.fill)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(l.v, f.fill)) END AS scale
           FROM nl l JOIN fills f ON l.feature = f.feature WHERE l.split = 'train' GROUP BY l.feature)""",
        "num_order AS (SELECT * FROM (VALUES "
        + ", ".join(f"('{c}', {i})" for i, c in enumerate(_DESIGN_NUMERIC))
        + ") t(feature, ord))",
        """num_pos AS (SELECT o.feature, CAST(row_number() OVER (ORDER BY o.ord) - 1 AS INTEGER) AS position
            FROM num_order o JOIN fills f ON o.feature = f.feature)""",
        "cl AS (SELECT SEQ_ID, split, feature, v FROM (SELECT SEQ_ID, split, "
        + ", ".join(CATS)
        + " FROM split_rows) UNPIVOT INCLUDE NULLS (v FOR feature IN (" + ", ".join(CATS) + ")))",
        """modes AS (SELECT feature, arg_min(v, (-n, v)) AS mode
          FROM (SELECT feature, v, count(*) AS n FROM cl WHERE split = 'train' AND v IS NOT NULL GROUP BY feature, v)
          GROUP BY feature)""",
        """vocab AS (SELECT feature, v AS category, row_number() OVER (PARTITION BY feature ORDER BY v) - 1 AS slot
          FROM (SELECT DISTINCT feature, v FROM cl WHERE split = 'train' AND v IS NOT NULL))""",
        "cat_order AS (SELECT * FROM (VALUES " + ", ".join(f"('{c}', {i})" for i, c in enumerate(CATS)) + ") t(feature, ord))",
        """cat_offset AS (
  SELECT o.feature, (SELECT count(*) FROM num_pos)
         + coalesce(sum(coalesce(s.n, 0)) OVER (ORDER BY o.ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM cat_order o LEFT JOIN (SELECT feature, count(*) AS n FROM vocab GROUP BY feature) s ON o.feature = s.feature)""",
    ],
    """SELECT l.SEQ_ID, p.position, 'num__' || l.feature AS feature, (coalesce(l.v, f.fill) - s.mean) / s.scale AS value
FROM nl l JOIN fills f ON l.feature = f.feature JOIN scales s ON l.feature = s.feature JOIN num_pos p ON l.feature = p.feature
UNION ALL
SELECT c.SEQ_ID, CAST(o.off + v.slot AS INTEGER), 'cat__' || c.feature || '_' || v.category, 1.0
FROM cl c LEFT JOIN modes m ON c.feature = m.feature
JOIN vocab v ON v.feature = c.feature AND v.category = coalesce(c.v, m.mode)
JOIN cat_offset o ON o.feature = c.feature""",
)


POLICY_BACKTEST = _with(
    SCORING
    + [
        f"""held AS (SELECT *, CAST(y_true AS DOUBLE) AS y, p_spoilage AS p, {grid_severity_sql()} AS sev,
  {grid_beta_sql(f"median({_num('MIN_FLYTIME_PER_LEG')}) OVER (PARTITION BY model_name)")} AS beta
  FROM scored WHERE split = 'test')""",
        f"""options AS (
  SELECT case_id, model_name, SEQ_ID, CAST(h AS DOUBLE) AS h,
         {_cost('h', 'delay_cost_per_min', 'disruption_cost')} AS expected, {_cost('h', 'delay_cost_per_min', 'disruption_cost', p='y')} AS actual
  FROM held, (SELECT *, unnest(hold_options) AS h FROM cost_cases))""",
        f"""fixed AS (
  SELECT case_id, model_name, SEQ_ID, {_cost('5', 'delay_cost_per_min', 'disruption_cost', p='y')} AS actual FROM held, cost_cases)""",
        """chosen AS (
  SELECT case_id, model_name, 'No Hold' AS policy, 0.0 AS h, actual FROM options WHERE h = 0
  UNION ALL SELECT case_id, model_name, 'Always Hold 5', 5.0, actual FROM fixed
  UNION ALL SELECT case_id, model_name, 'Model Recommended', arg_min(h, (expected, h)), arg_min(actual, (expected, h))
            FROM options GROUP BY case_id, model_name, SEQ_ID
  UNION ALL SELECT case_id, model_name, 'Perfect Foresight', arg_min(h, (actual, h)), min(actual)
            FROM options GROUP BY case_id, model_name, SEQ_ID)""",
        """means AS (SELECT case_id, model_name, policy, count(*) AS n_rows, CAST(avg(h) AS DOUBLE) AS avg_hold, avg(actual) AS avg_actual_cost
  FROM chosen GROUP BY case_id, model_name, policy)""",
    ],
    """SELECT m.*, m.avg_actual_cost - f.avg_actual_cost AS regret
  FROM means m JOIN means f ON f.case_id = m.case_id AND f.model_name = m.model_name AND f.policy = 'Perfect Foresight'""",
)


PARSE_DATES_BY_FORMAT = _with(
    [CURRENT_CTE, f"texts AS (SELECT SEQ_ID, {_trim('SEQ_SCHD_START_DT')} AS t FROM current_rows)",
     """tried AS (SELECT SEQ_ID,
          CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d') END AS a,
          CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS b,
          CASE WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(t, '%m/%d/%Y') END AS c FROM texts)"""],
    """SELECT SEQ_ID, coalesce(a, b, c) AS start_ts,
       CASE WHEN a IS NOT NULL THEN 'YYYY-MM-DD' WHEN b IS NOT NULL THEN 'YYYY-MM-DD HH:MM:SS' WHEN c IS NOT NULL THEN 'MM/DD/YYYY' END AS date_format
FROM tried""",
)

LABEL_MATURITY = _with(
    [*PREP[:3],
     "sized AS (SELECT *, CAST(date_trunc('month', start_ts) AS DATE) AS start_month FROM clean)",
     f"""landed AS (SELECT s.start_month, s.SEQ_ID, s.target_spoilage AS final, t.LOAD_TS,
            CASE WHEN upper({_trim('t.SPOILAGE')}) = 'NOT SPOILED' THEN 0 ELSE 1 END AS label
          FROM sized s JOIN trip_sequences t ON s.SEQ_ID = t.SEQ_ID)""",
     "months AS (SELECT DISTINCT start_month, CAST(date_trunc('month', LOAD_TS) AS DATE) AS as_of_month FROM landed)",
     """states AS (SELECT m.start_month, m.as_of_month, l.SEQ_ID, any_value(l.final) AS final, arg_max(l.label, l.LOAD_TS) AS label
          FROM months m JOIN landed l ON l.start_month = m.start_month AND l.LOAD_TS < m.as_of_month + INTERVAL 1 MONTH
          GROUP BY m.start_month, m.as_of_month, l.SEQ_ID)""",
     "sizes AS (SELECT start_month, count(*) AS n FROM sized GROUP BY start_month)"],
    """SELECT s.start_month, s.as_of_month, count(*) AS n_known, count(*) / CAST(any_value(z.n) AS DOUBLE) AS share_known,
       count(*) FILTER (WHERE s.label <> s.final) AS n_to_change
FROM states s JOIN sizes z ON s.start_month = z.start_month GROUP BY s.start_month, s.as_of_month""",
)

REQUEST_AUDIT = _with(
    [*PREP[:3],
     """known AS (SELECT r.request_id, arg_max(s.p_spoilage, s.scored_at) AS p FROM hold_requests r
          JOIN risk_scores s ON s.SEQ_ID = r.SEQ_ID AND s.scored_at <= r.requested_at AND s.model_name = 'logit_v1'
               AND s.p_spoilage IS NOT NULL AND NOT isnan(s.p_spoilage) GROUP BY r.request_id)""",
     """asked AS (SELECT r.*, k.p, coalesce(delay_cost_per_min, 100.0) AS delay, coalesce(disruption_cost, 3000.0) AS disruption,
            coalesce(max_hold, 15) AS mh FROM (SELECT DISTINCT * FROM hold_requests) r LEFT JOIN known k ON r.request_id = k.request_id)""",
     f"""priced AS (SELECT *, {grid_severity_sql()} AS sev, {grid_beta_sql(_num('MIN_FLYTIME_PER_LEG'))} AS beta FROM asked)""",
     f"""advised AS (SELECT request_id, arg_min(h, ({_cost('h', 'delay', 'disruption')}, h)) AS h
          FROM priced, LATERAL (SELECT unnest(range(0, mh + 1)) AS h) WHERE p IS NOT NULL AND mh >= 0 GROUP BY request_id)""",
     """paid AS (SELECT q.request_id, q.SEQ_ID, q.requested_at, q.p AS p_known, CAST(a.h AS INTEGER) AS recommended_hold,
            c.target_spoilage AS y_true, a.h * q.delay + c.target_spoilage * exp(-q.beta * a.h) * q.disruption * q.sev + 20.0 * a.h * a.h AS actual_cost,
            c.target_spoilage * q.disruption * q.sev AS actual_cost_no_hold
          FROM priced q LEFT JOIN advised a ON q.request_id = a.request_id LEFT JOIN clean c ON q.SEQ_ID = c.SEQ_ID)"""],
    "SELECT *, actual_cost_no_hold - actual_cost AS saving FROM paid",
)


def sql_equivalents() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every job whose result SQL can state exactly."""
    return {
        "current_sequences": CURRENT_SEQUENCES,
        "sequence_upsert_stream": CURRENT_SEQUENCES,
        "parse_dates": PARSE_DATES,
        "create_target": CREATE_TARGET,
        "drop_undated": DROP_UNDATED,
        "clean_categories": CLEAN_CATEGORIES,
        "normalize_start_hour": NORMALIZE_START_HOUR,
        "coerce_numeric": COERCE_NUMERIC,
        "preprocess": PREPROCESS,
        "csv_sink": PREPROCESS,
        "calendar_features": CALENDAR_FEATURES,
        "modeling_table": MODELING_TABLE,
        "select_features": SELECT_FEATURES,
        "sort_by_time": SORT_BY_TIME,
        "time_split": TIME_SPLIT,
        "stage_counts": STAGE_COUNTS,
        "target_distribution": TARGET_DISTRIBUTION,
        "leakage_profile": LEAKAGE_PROFILE,
        "first_outcomes": FIRST_OUTCOMES,
        "spoilage_rate_by_month": SPOILAGE_RATE_BY_MONTH,
        "latest_scores": LATEST_SCORES,
        "latest_scores_stream": LATEST_SCORES,
        "attach_scores": ATTACH_SCORES,
        "threshold_label": THRESHOLD_LABEL,
        "grid_severity": GRID_SEVERITY,
        "grid_beta": GRID_BETA,
        "binary_severity": BINARY_SEVERITY,
        "binary_beta": BINARY_BETA,
        "risk_after_hold": RISK_AFTER_HOLD,
        "cost_grid": COST_GRID,
        "best_hold": BEST_HOLD,
        "decision_table": DECISION_TABLE,
        "first_decisions": FIRST_DECISIONS,
        "hold_distribution": HOLD_DISTRIBUTION,
        "policy_comparison": POLICY_COMPARISON,
        "policy_comparison_by_model": POLICY_COMPARISON_BY_MODEL,
        "benefit_by_base": BENEFIT_BY_BASE,
        "hold_rate_by_month": HOLD_RATE_BY_MONTH,
        "sensitivity_summary": SENSITIVITY_SUMMARY,
        "hold_shares": HOLD_SHARES,
        "stacked_shares": STACKED_SHARES,
        "cost_curve": COST_CURVE,
        "binary_decision": BINARY_DECISION,
        "decision_summary": DECISION_SUMMARY,
        "json_sink": DECISION_SUMMARY,
        "flat_risk_costs": FLAT_RISK_COSTS,
        "scenario_actions": SCENARIO_ACTIONS,
        "streaming_scenario_actions": SCENARIO_ACTIONS,
        "validate_requests": VALIDATE_REQUESTS,
        "request_dedupe_stream": REQUEST_DEDUPE,
        "recommend_from_scores": RECOMMEND_FROM_SCORES,
        "roc_auc": ROC_AUC,
        "average_precision": AVERAGE_PRECISION,
        "confusion_matrix": CONFUSION_MATRIX,
        "roc_points": ROC_POINTS,
        "pr_points": PR_POINTS,
        "roc_auc_by_month": ROC_AUC_BY_MONTH,
        "impute_median": IMPUTE_MEDIAN,
        "impute_mode": IMPUTE_MODE,
        "one_hot": ONE_HOT,
        "class_weights": CLASS_WEIGHTS,
        "evaluate_classifier": EVALUATE_CLASSIFIER,
        "classification_report": CLASSIFICATION_REPORT,
        "model_comparison": MODEL_COMPARISON,
        "standardize": STANDARDIZE,
        "assemble_features": ASSEMBLE_FEATURES,
        "calibration_by_bin": CALIBRATION_BY_BIN,
        "policy_backtest": POLICY_BACKTEST,
        "parse_dates_by_format": PARSE_DATES_BY_FORMAT,
        "label_maturity": LABEL_MATURITY,
        "request_audit": REQUEST_AUDIT,
    }
