"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each query reads the delivered tables as views named ``claim_extract``,
``claim_extract_late`` and ``claim_csv_lines`` and is written independently
of the Spark code, straight from the definitions of the jobs. The tests run
them in DuckDB and compare the results with the jobs' output. Shared steps
(conforming raw text, accepting claims, cleaning, rules, scores) are common
table expressions that the queries below combine.
"""

from __future__ import annotations

from claimlens.config import DIALYSIS_CODES, MISSING_MARKERS
from claimlens.schema import RAW_COLUMNS, RAW_NAMES, RULE_NAMES

MARKERS = ", ".join("'" + m.replace("'", "''") + "'" for m in MISSING_MARKERS)
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
DIALYSIS = ", ".join(f"'{c}'" for c in DIALYSIS_CODES)


def _conformed_column(name: str, kind: str, source: str | None) -> str:
    if source is None:
        sql_type = {"string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT"}.get(kind, "DECIMAL(18,2)")
        return f"CAST(NULL AS {sql_type}) AS {name}"
    c = f"CAST({source} AS VARCHAR)"
    present = f"{c} NOT IN ({MARKERS}) AND regexp_full_match({c}, '{NUMBER}')"
    if kind == "string":
        return f"CASE WHEN {c} IN ({MARKERS}) THEN NULL ELSE {c} END AS {name}"
    if kind in ("int", "bigint"):
        target = "INTEGER" if kind == "int" else "BIGINT"
        d = f"TRY_CAST({c} AS DOUBLE)"
        return f"CASE WHEN {present} AND floor({d}) = {d} THEN TRY_CAST({d} AS {target}) END AS {name}"
    return f"CASE WHEN {present} THEN TRY_CAST({c} AS DECIMAL(18,2)) END AS {name}"


def _conformed_select(table: str, absent: tuple[str, ...] = (), extra: str = "") -> str:
    cols = []
    for name, dtype in RAW_COLUMNS:
        kind = dtype.simpleString()
        kind = "money" if kind.startswith("decimal") else kind
        cols.append(_conformed_column(name, kind, None if name in absent else name))
    return f"SELECT {', '.join(cols)}{extra} FROM {table}"


def _date(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') THEN CAST(TRY_STRPTIME({col}, '%Y%m%d') AS DATE) END"


RAW_COLS = ", ".join(RAW_NAMES)

# Conformed raw rows of the extract, and of the late delivery with its receipt columns.
RAW_CTE = f"raw AS ({_conformed_select('claim_extract')})"
LATE_CTE = f"late AS ({_conformed_select('claim_extract_late', ('bene_esrd_ind',), ', received_ts, source_batch')})"

# Distinct raw rows with copies, and accepted claims (keys whose rows all agree).
ACCEPTED_CTES = f"""
{RAW_CTE},
versions AS (SELECT {RAW_COLS}, count(*) AS copies FROM raw GROUP BY ALL),
key_versions AS (
  SELECT clm_id, count(*) AS versions, sum(copies) AS rows_n FROM versions
  WHERE clm_id IS NOT NULL GROUP BY clm_id),
accepted AS (
  SELECT {', '.join('v.' + c for c in RAW_NAMES)} FROM versions v
  JOIN key_versions k ON v.clm_id = k.clm_id AND k.versions = 1)
"""


def stages_ctes(source: str) -> str:
    """Clean, flag, risk and score CTEs over a CTE ``source`` of accepted raw rows."""
    return f"""
feat AS (
  SELECT clm_id, desynpuf_id AS bene_id, prf_physn_npi_1, sp_state_code, bene_county_cd,
    CASE WHEN b_dt IS NOT NULL AND f_dt IS NOT NULL THEN CAST(year(f_dt) - year(b_dt)
      - CASE WHEN month(f_dt) * 100 + day(f_dt) < month(b_dt) * 100 + day(b_dt) THEN 1 ELSE 0 END AS INTEGER) END AS age,
    bene_sex_ident_cd AS sex, bene_race_cd AS race,
    CAST(coalesce(plan_cvrg_mos_num, bene_hi_cvrage_tot_mons) AS INTEGER) AS coverage_mos,
    CAST(sp_chrnkidn AS INTEGER) AS chronic_ckd,
    f_dt AS clm_from_dt, t_dt AS clm_thru_dt,
    CAST(greatest(0, coalesce(date_diff('day', f_dt, t_dt), 0)) AS INTEGER) AS los_days,
    icd9_dgns_cd_1, hcpcs_cd_1, line_nch_pmt_amt_1,
    CAST(coalesce(line_bene_ptb_ddctbl_amt_1, 0) + coalesce(line_coinsrnc_amt_1, 0) AS DECIMAL(18,2)) AS pt_liability,
    coalesce(medreimb_car, medreimb_op, medreimb_ip) AS total_reimb
  FROM (SELECT *, {_date('bene_birth_dt')} AS b_dt, {_date('clm_from_dt')} AS f_dt, {_date('clm_thru_dt')} AS t_dt
        FROM {source})
),
baseline AS (
  SELECT prf_physn_npi_1,
    quantile_cont(CAST(CAST(line_nch_pmt_amt_1 * 100 AS BIGINT) AS DOUBLE), 0.5) / 100.0 AS provider_median,
    quantile_cont(CAST(CAST(line_nch_pmt_amt_1 * 100 AS BIGINT) AS DOUBLE), 0.95) / 100.0 AS provider_p95
  FROM feat WHERE prf_physn_npi_1 IS NOT NULL AND line_nch_pmt_amt_1 IS NOT NULL GROUP BY prf_physn_npi_1
),
clean AS (
  SELECT f.*, b.provider_median, b.provider_p95,
    CASE WHEN b.provider_p95 > 0 THEN CAST(f.line_nch_pmt_amt_1 AS DOUBLE) / b.provider_p95 END AS amt_to_p95_ratio
  FROM feat f LEFT JOIN baseline b ON f.prf_physn_npi_1 = b.prf_physn_npi_1
),
quartiles AS (
  SELECT hcpcs_cd_1,
    quantile_cont(CAST(CAST(line_nch_pmt_amt_1 * 100 AS BIGINT) AS DOUBLE), 0.25) AS q1c,
    quantile_cont(CAST(CAST(line_nch_pmt_amt_1 * 100 AS BIGINT) AS DOUBLE), 0.75) AS q3c
  FROM clean WHERE hcpcs_cd_1 IS NOT NULL AND line_nch_pmt_amt_1 IS NOT NULL GROUP BY hcpcs_cd_1
),
ordered AS (
  SELECT c.*, q.q1c, q.q3c,
    lag(clm_thru_dt) OVER (PARTITION BY bene_id, icd9_dgns_cd_1
      ORDER BY clm_from_dt ASC NULLS LAST, clm_thru_dt ASC NULLS LAST, clm_id) AS prev_thru
  FROM clean c LEFT JOIN quartiles q ON c.hcpcs_cd_1 = q.hcpcs_cd_1
),
rules AS (
  SELECT *,
    coalesce(clm_from_dt <= prev_thru, false) AS rule_dup,
    coalesce(coverage_mos, 0) <= 0 AS rule_cov,
    coalesce((lower(substr(hcpcs_cd_1, 1, 3)) = 'dia' OR hcpcs_cd_1 IN ({DIALYSIS})), false)
      AND chronic_ckd IS DISTINCT FROM 1 AS rule_mismatch,
    coalesce(q3c > q1c AND CAST(CAST(line_nch_pmt_amt_1 * 100 AS BIGINT) AS DOUBLE) > q3c + 3 * (q3c - q1c), false) AS rule_upcode,
    coalesce(line_nch_pmt_amt_1 IS NOT NULL AND line_nch_pmt_amt_1 <> 0 AND (
      pt_liability * sign(line_nch_pmt_amt_1) < 0.02 * abs(line_nch_pmt_amt_1)
      OR pt_liability * sign(line_nch_pmt_amt_1) > 0.50 * abs(line_nch_pmt_amt_1)), false) AS rule_liability
  FROM ordered
),
flagged AS (
  SELECT * EXCLUDE (q1c, q3c, prev_thru),
    CAST(CAST(rule_dup AS INTEGER) + CAST(rule_cov AS INTEGER) + CAST(rule_mismatch AS INTEGER)
      + CAST(rule_upcode AS INTEGER) + CAST(rule_liability AS INTEGER) AS INTEGER) AS rule_count
  FROM rules
),
profile AS (
  SELECT prf_physn_npi_1, CAST(count(*) AS INTEGER) AS claims_cnt,
    quantile_cont(CAST(CAST(line_nch_pmt_amt_1 * 100 AS BIGINT) AS DOUBLE), 0.5) / 100.0 AS median_payment,
    avg(CASE WHEN rule_count > 0 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS flag_rate,
    CAST(count(DISTINCT hcpcs_cd_1) AS INTEGER) AS unique_hcpcs_cnt
  FROM flagged WHERE prf_physn_npi_1 IS NOT NULL GROUP BY prf_physn_npi_1
),
profile_bounds AS (
  SELECT min(median_payment) AS mn_m, max(median_payment) AS mx_m, min(flag_rate) AS mn_f, max(flag_rate) AS mx_f,
    CAST(min(unique_hcpcs_cnt) AS DOUBLE) AS mn_u, CAST(max(unique_hcpcs_cnt) AS DOUBLE) AS mx_u
  FROM profile
),
scaled AS (
  SELECT p.*,
    CASE WHEN mx_m <> mn_m THEN (median_payment - mn_m) / (mx_m - mn_m) END AS s_median,
    CASE WHEN mx_f <> mn_f THEN (flag_rate - mn_f) / (mx_f - mn_f) END AS s_flagrate,
    CASE WHEN mx_u <> mn_u THEN (CAST(unique_hcpcs_cnt AS DOUBLE) - mn_u) / (mx_u - mn_u) END AS s_unique,
    CASE WHEN mx_u > mn_u AND CAST(unique_hcpcs_cnt AS DOUBLE) = mx_u THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS s_unique_step
  FROM profile p CROSS JOIN profile_bounds
),
risk AS (
  SELECT prf_physn_npi_1, claims_cnt, median_payment, flag_rate, unique_hcpcs_cnt,
    CAST(100.0 AS DOUBLE) * (CAST(0.4 AS DOUBLE) * coalesce(s_median, 0) + CAST(0.4 AS DOUBLE) * coalesce(s_flagrate, 0)
      + CAST(0.2 AS DOUBLE) * coalesce(s_unique_step, 0)) AS risk_score
  FROM scaled
),
resid AS (
  SELECT f.clm_id, f.rule_count, r.risk_score,
    CASE WHEN f.provider_p95 <> 0 THEN greatest(CAST(0 AS DOUBLE),
      CAST(f.line_nch_pmt_amt_1 AS DOUBLE) - coalesce(f.provider_p95, CAST(0 AS DOUBLE))) / f.provider_p95 END AS resid_ratio
  FROM flagged f LEFT JOIN risk r ON f.prf_physn_npi_1 = r.prf_physn_npi_1
),
components AS (
  SELECT clm_id, rule_count,
    CASE WHEN mx <> mn THEN (resid_ratio - mn) / (mx - mn) END AS s_resid,
    CAST(least(coalesce(rule_count, 0), 5) AS DOUBLE) / CAST(5 AS DOUBLE) AS s_rules,
    coalesce(risk_score, CAST(0 AS DOUBLE)) / CAST(100 AS DOUBLE) AS s_prisk
  FROM resid CROSS JOIN (SELECT min(resid_ratio) AS mn, max(resid_ratio) AS mx FROM resid)
),
scored AS (
  SELECT clm_id,
    CAST(0.50 AS DOUBLE) * coalesce(s_resid, 0) + CAST(0.35 AS DOUBLE) * coalesce(s_rules, 0)
      + CAST(0.15 AS DOUBLE) * coalesce(s_prisk, 0) AS anomaly_score,
    CAST(coalesce(rule_count, 0) AS INTEGER) AS rule_count
  FROM components
),
cutoff AS (SELECT quantile_cont(anomaly_score, 0.99) AS p_cut FROM scored),
calibrated AS (
  SELECT s.clm_id, s.anomaly_score, s.rule_count, coalesce(s.anomaly_score >= c.p_cut, false) AS is_priority
  FROM scored s CROSS JOIN cutoff c
),
wide AS (
  SELECT f.*, c.anomaly_score, c.is_priority FROM flagged f JOIN calibrated c ON f.clm_id = c.clm_id
)"""


STAGES = f"WITH {ACCEPTED_CTES.strip()},\n{stages_ctes('accepted')}\n"

CLEAN_COLS = (
    "clm_id, bene_id, prf_physn_npi_1, sp_state_code, bene_county_cd, age, sex, race, coverage_mos, "
    "chronic_ckd, clm_from_dt, clm_thru_dt, los_days, icd9_dgns_cd_1, hcpcs_cd_1, line_nch_pmt_amt_1, "
    "pt_liability, total_reimb, provider_median, provider_p95, amt_to_p95_ratio"
)
FLAG_COLS = "clm_id, rule_dup, rule_cov, rule_mismatch, rule_upcode, rule_liability, rule_count"

INGEST_EXTRACT = f"WITH {RAW_CTE} SELECT * FROM raw"
INGEST_LATE_DELIVERY = f"WITH {LATE_CTE} SELECT {RAW_COLS} FROM late"

HEADER_DRIFT_REPORT = f"""
WITH delivered AS (
  SELECT column_name AS delivered_as, lower(column_name) AS key FROM information_schema.columns
  WHERE table_name = 'claim_extract_late'),
expected AS (SELECT unnest([{', '.join(f"'{n}'" for n in RAW_NAMES)}]) AS key)
SELECT coalesce(e.key, d.key) AS column_name, d.delivered_as,
  CASE WHEN e.key IS NOT NULL AND d.key IS NOT NULL THEN 'matched' WHEN e.key IS NULL THEN 'extra' ELSE 'missing' END AS status
FROM expected e FULL OUTER JOIN delivered d ON e.key = d.key
"""

DATASET_PREVIEW = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
  CASE WHEN data_type = 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
  (SELECT count(*) FROM claim_extract) AS rows
FROM information_schema.columns WHERE table_name = 'claim_extract'
"""

KEY_AUDIT = f"""
WITH {RAW_CTE},
versions AS (SELECT {RAW_COLS}, count(*) AS copies FROM raw GROUP BY ALL)
SELECT clm_id, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM versions GROUP BY clm_id HAVING clm_id IS NULL OR sum(copies) > 1
"""

QUARANTINE_KEY_CONFLICTS = f"""
WITH {ACCEPTED_CTES.strip()}
SELECT clm_id, CAST(versions AS BIGINT) AS versions, CAST(rows_n AS BIGINT) AS rows FROM key_versions WHERE versions > 1
"""

EXACT_DUPLICATE_ROWS = f"""
WITH {RAW_CTE}
SELECT clm_id, CAST(count(*) AS BIGINT) AS copies FROM raw GROUP BY ALL HAVING count(*) > 1
""".replace("SELECT clm_id, CAST(count(*) AS BIGINT) AS copies FROM raw GROUP BY ALL",
            f"SELECT clm_id, CAST(count(*) AS BIGINT) AS copies FROM raw GROUP BY {RAW_COLS}")

BENEFICIARY_CONFLICTS = f"""
WITH {RAW_CTE},
rows_per AS (SELECT desynpuf_id, CAST(count(*) AS BIGINT) AS rows FROM raw WHERE desynpuf_id IS NOT NULL GROUP BY 1),
vals AS (
  UNPIVOT (SELECT desynpuf_id, bene_birth_dt, bene_death_dt, bene_sex_ident_cd, bene_race_cd, sp_state_code, bene_county_cd
           FROM raw WHERE desynpuf_id IS NOT NULL)
  ON bene_birth_dt, bene_death_dt, bene_sex_ident_cd, bene_race_cd, sp_state_code, bene_county_cd
  INTO NAME attribute VALUE value)
SELECT v.desynpuf_id, v.attribute, CAST(count(DISTINCT v.value) AS BIGINT) AS distinct_values, r.rows
FROM vals v JOIN rows_per r ON v.desynpuf_id = r.desynpuf_id
GROUP BY v.desynpuf_id, v.attribute, r.rows HAVING count(DISTINCT v.value) >= 2
"""

DATE_ANOMALIES = f"""
WITH {ACCEPTED_CTES.strip()},
d AS (SELECT *, {_date('clm_from_dt')} AS f, {_date('clm_thru_dt')} AS t, {_date('bene_birth_dt')} AS b,
  {_date('bene_death_dt')} AS x FROM accepted)
SELECT CAST(count(*) AS BIGINT) AS claims,
  CAST(count(*) FILTER (WHERE clm_from_dt IS NULL OR clm_from_dt = '0') AS BIGINT) AS missing_from,
  CAST(count(*) FILTER (WHERE clm_from_dt <> '0' AND f IS NULL) AS BIGINT) AS invalid_from,
  CAST(count(*) FILTER (WHERE clm_thru_dt IS NULL OR clm_thru_dt = '0') AS BIGINT) AS missing_thru,
  CAST(count(*) FILTER (WHERE clm_thru_dt <> '0' AND t IS NULL) AS BIGINT) AS invalid_thru,
  CAST(count(*) FILTER (WHERE bene_birth_dt <> '0' AND b IS NULL) AS BIGINT) AS invalid_birth,
  CAST(count(*) FILTER (WHERE t < f) AS BIGINT) AS thru_before_from,
  CAST(count(*) FILTER (WHERE b > f) AS BIGINT) AS born_after_service,
  CAST(count(*) FILTER (WHERE x < f) AS BIGINT) AS died_before_service
FROM d
"""

CLEAN_CLAIMS = STAGES + f"SELECT {CLEAN_COLS} FROM clean"
PROVIDER_BASELINE = STAGES + "SELECT * FROM baseline"
PROCEDURE_QUARTILES = STAGES + "SELECT hcpcs_cd_1, q1c / 100.0 AS q1, q3c / 100.0 AS q3 FROM quartiles"
RULE_OVERLAP = STAGES + "SELECT clm_id, rule_dup FROM flagged"
RULE_COVERAGE = STAGES + "SELECT clm_id, rule_cov FROM flagged"
RULE_MISMATCH = STAGES + "SELECT clm_id, rule_mismatch FROM flagged"
RULE_UPCODING = STAGES + "SELECT clm_id, rule_upcode FROM flagged"
RULE_LIABILITY = STAGES + "SELECT clm_id, rule_liability FROM flagged"
FLAG_CLAIMS = STAGES + f"SELECT {FLAG_COLS} FROM flagged"
PROVIDER_PROFILE = STAGES + "SELECT * FROM profile"
PROVIDER_SCALED_FEATURES = STAGES + "SELECT prf_physn_npi_1, s_median, s_flagrate, s_unique FROM scaled"
PROVIDER_RISK = STAGES + "SELECT * FROM risk"
PROVIDER_RISK_CONTINUOUS = STAGES + """
SELECT prf_physn_npi_1, claims_cnt, median_payment, flag_rate, unique_hcpcs_cnt,
  CAST(100.0 AS DOUBLE) * (CAST(0.4 AS DOUBLE) * coalesce(s_median, 0) + CAST(0.4 AS DOUBLE) * coalesce(s_flagrate, 0)
    + CAST(0.2 AS DOUBLE) * coalesce(s_unique, 0)) AS risk_score
FROM scaled"""
CLAIM_RESIDUALS = STAGES + "SELECT clm_id, resid_ratio FROM resid"
SCORE_COMPONENTS = STAGES + "SELECT clm_id, s_resid, s_rules, s_prisk FROM components"
SCORE_CLAIMS = STAGES + "SELECT clm_id, anomaly_score, rule_count, anomaly_score >= 0.85 AS is_priority FROM scored"
SCORE_CUTOFF = STAGES + "SELECT p_cut FROM cutoff"
CALIBRATE_PRIORITY = STAGES + "SELECT * FROM calibrated"

KPIS = STAGES + """
SELECT CAST(count(*) AS BIGINT) AS claims, CAST(count(*) FILTER (WHERE rule_count > 0) AS BIGINT) AS flagged,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE rule_count > 0) / count(*) END AS flagged_share,
  CAST(count(*) FILTER (WHERE is_priority) AS BIGINT) AS priority,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_priority) / count(*) END AS priority_share
FROM calibrated"""

TOP_PROVIDERS = STAGES + """
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, prf_physn_npi_1) AS INTEGER) AS rank,
  prf_physn_npi_1, risk_score, claims_cnt, flag_rate
FROM risk ORDER BY risk_score DESC, prf_physn_npi_1 LIMIT 20"""

STATE_TRENDS = STAGES + """
SELECT sp_state_code, CAST(date_trunc('month', clm_from_dt) AS DATE) AS service_month, CAST(count(*) AS BIGINT) AS claims,
  CAST(sum(line_nch_pmt_amt_1) AS DECIMAL(28,2)) AS paid_total,
  avg(CASE WHEN rule_count > 0 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS flag_rate,
  CAST(count(*) FILTER (WHERE is_priority) AS BIGINT) AS priority_claims
FROM wide GROUP BY 1, 2"""

PRIORITY_QUEUE = STAGES + """
SELECT row_number() OVER (ORDER BY anomaly_score DESC, clm_id) AS queue_rank, clm_id, prf_physn_npi_1, bene_id,
  hcpcs_cd_1, line_nch_pmt_amt_1, anomaly_score, rule_dup, rule_cov, rule_mismatch, rule_upcode, rule_liability, rule_count
FROM wide WHERE is_priority"""

HIGH_FLAG_PROVIDERS = STAGES + "SELECT prf_physn_npi_1, claims_cnt, flag_rate, risk_score FROM risk WHERE flag_rate > 0.90"

RULE_COOCCURRENCE = STAGES + """,
names AS (SELECT * FROM (VALUES (1, 'rule_dup'), (2, 'rule_cov'), (3, 'rule_mismatch'), (4, 'rule_upcode'),
  (5, 'rule_liability')) t(i, name)),
cells AS (UNPIVOT (SELECT clm_id, rule_dup, rule_cov, rule_mismatch, rule_upcode, rule_liability FROM flagged)
  ON rule_dup, rule_cov, rule_mismatch, rule_upcode, rule_liability INTO NAME rule VALUE fired)
SELECT a.name AS rule_a, b.name AS rule_b,
  CAST((SELECT count(*) FROM cells x JOIN cells y ON x.clm_id = y.clm_id
        WHERE x.rule = a.name AND y.rule = b.name AND x.fired AND y.fired) AS BIGINT) AS claims
FROM names a JOIN names b ON a.i <= b.i"""

PROVIDER_RULE_BREAKDOWN = STAGES + """
SELECT prf_physn_npi_1, CAST(count(*) AS BIGINT) AS claims,
  CAST(count(*) FILTER (WHERE rule_dup) AS BIGINT) AS dup, CAST(count(*) FILTER (WHERE rule_cov) AS BIGINT) AS cov,
  CAST(count(*) FILTER (WHERE rule_mismatch) AS BIGINT) AS mismatch,
  CAST(count(*) FILTER (WHERE rule_upcode) AS BIGINT) AS upcode,
  CAST(count(*) FILTER (WHERE rule_liability) AS BIGINT) AS liability
FROM flagged WHERE prf_physn_npi_1 IS NOT NULL GROUP BY 1"""

PROCEDURE_UPCODING_SUMMARY = STAGES + """
SELECT q.hcpcs_cd_1,
  CAST((SELECT count(*) FROM flagged f WHERE f.hcpcs_cd_1 = q.hcpcs_cd_1 AND f.line_nch_pmt_amt_1 IS NOT NULL) AS BIGINT) AS paid_claims,
  q.q1c / 100.0 AS q1, q.q3c / 100.0 AS q3, q.q3c / 100.0 + 3 * (q.q3c / 100.0 - q.q1c / 100.0) AS fence,
  CAST((SELECT count(*) FROM flagged f WHERE f.hcpcs_cd_1 = q.hcpcs_cd_1 AND f.rule_upcode) AS BIGINT) AS upcoded
FROM quartiles q"""

BENEFICIARY_RISK_SUMMARY = STAGES + """
SELECT bene_id, CAST(count(*) AS BIGINT) AS claims, CAST(count(*) FILTER (WHERE rule_count > 0) AS BIGINT) AS flagged_claims,
  CAST(count(*) FILTER (WHERE is_priority) AS BIGINT) AS priority_claims,
  CAST(sum(line_nch_pmt_amt_1) AS DECIMAL(28,2)) AS paid_total, max(anomaly_score) AS max_score
FROM wide WHERE bene_id IS NOT NULL GROUP BY 1"""

PROVIDER_MONTH_TREND = STAGES + """
SELECT prf_physn_npi_1, CAST(date_trunc('month', clm_from_dt) AS DATE) AS service_month, CAST(count(*) AS BIGINT) AS claims,
  CAST(count(*) FILTER (WHERE rule_count > 0) AS BIGINT) AS flagged_claims,
  CAST(sum(line_nch_pmt_amt_1) AS DECIMAL(28,2)) AS paid_total
FROM flagged WHERE prf_physn_npi_1 IS NOT NULL GROUP BY 1, 2"""

STATE_TOP_PROVIDERS = STAGES + """,
counts AS (SELECT sp_state_code, prf_physn_npi_1, CAST(count(*) AS BIGINT) AS priority_claims FROM wide
  WHERE is_priority AND sp_state_code IS NOT NULL AND prf_physn_npi_1 IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY sp_state_code ORDER BY priority_claims DESC, prf_physn_npi_1) AS INTEGER) AS rank FROM counts)
SELECT sp_state_code, rank, prf_physn_npi_1, priority_claims FROM ranked WHERE rank <= 3"""

SCORE_DECILES = STAGES + """,
qs AS (SELECT quantile_cont(anomaly_score, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS q FROM calibrated),
deciles AS (SELECT CAST(d AS INTEGER) AS decile, q[d + 1] AS score FROM qs, range(0, 11) t(d)
  WHERE (SELECT count(*) FROM calibrated) > 0)
SELECT decile, score, CAST((SELECT count(*) FROM calibrated c WHERE c.anomaly_score >= deciles.score) AS BIGINT) AS claims_at_or_above
FROM deciles"""

PRIORITY_SWEEP = STAGES + """,
cuts AS (
  SELECT 'p0.90' AS rule, (SELECT quantile_cont(anomaly_score, 0.90) FROM scored) AS cutoff
  UNION ALL SELECT 'p0.95', (SELECT quantile_cont(anomaly_score, 0.95) FROM scored)
  UNION ALL SELECT 'p0.99', (SELECT quantile_cont(anomaly_score, 0.99) FROM scored)
  UNION ALL SELECT 'p0.999', (SELECT quantile_cont(anomaly_score, 0.999) FROM scored)
  UNION ALL SELECT 'fixed0.85', CAST(0.85 AS DOUBLE))
SELECT rule, cutoff, CAST((SELECT count(*) FROM scored s WHERE s.anomaly_score >= cutoff) AS BIGINT) AS priority_claims,
  (SELECT count(*) FROM scored s WHERE s.anomaly_score >= cutoff) / (SELECT count(*) FROM scored) AS priority_share
FROM cuts"""

OVERLAP_EPISODES = STAGES + """,
c AS (SELECT bene_id, icd9_dgns_cd_1, clm_id, clm_from_dt AS s, greatest(clm_from_dt, coalesce(clm_thru_dt, clm_from_dt)) AS e
      FROM clean WHERE bene_id IS NOT NULL AND icd9_dgns_cd_1 IS NOT NULL AND clm_from_dt IS NOT NULL),
m AS (SELECT *, max(e) OVER (PARTITION BY bene_id, icd9_dgns_cd_1 ORDER BY s, e, clm_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM c),
n AS (SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END) OVER (PARTITION BY bene_id, icd9_dgns_cd_1
        ORDER BY s, e, clm_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM m)
SELECT bene_id, icd9_dgns_cd_1, min(clm_id) AS first_clm_id, min(s) AS episode_start, max(e) AS episode_end,
  CAST(count(*) AS BIGINT) AS claims
FROM n GROUP BY bene_id, icd9_dgns_cd_1, ep"""

DIALYSIS_CKD_SUMMARY = STAGES + f"""
SELECT chronic_ckd, CAST(count(*) AS BIGINT) AS claims, CAST(sum(line_nch_pmt_amt_1) AS DECIMAL(28,2)) AS paid_total,
  CAST(count(*) FILTER (WHERE rule_mismatch) AS BIGINT) AS mismatched
FROM flagged WHERE lower(substr(hcpcs_cd_1, 1, 3)) = 'dia' OR hcpcs_cd_1 IN ({DIALYSIS}) GROUP BY 1"""

COUNTY_PAYMENT_BASELINE = STAGES + """
SELECT sp_state_code, bene_county_cd, CAST(count(*) AS BIGINT) AS claims,
  CAST(count(line_nch_pmt_amt_1) AS BIGINT) AS paid_claims,
  quantile_cont(CAST(CAST(line_nch_pmt_amt_1 * 100 AS BIGINT) AS DOUBLE), 0.5) / 100.0 AS median_payment,
  quantile_cont(CAST(CAST(line_nch_pmt_amt_1 * 100 AS BIGINT) AS DOUBLE), 0.95) / 100.0 AS p95_payment
FROM clean WHERE sp_state_code IS NOT NULL AND bene_county_cd IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_BILLING = STAGES + """
SELECT bene_id, hcpcs_cd_1, clm_from_dt, count(*) AS claims, count(DISTINCT prf_physn_npi_1) AS providers, min(clm_id) AS first_clm_id,
  CAST(coalesce(sum(line_nch_pmt_amt_1) FILTER (WHERE line_nch_pmt_amt_1 > 0)
    - max(line_nch_pmt_amt_1) FILTER (WHERE line_nch_pmt_amt_1 > 0), 0) AS DECIMAL(28,2)) AS repeat_cost
FROM clean WHERE bene_id IS NOT NULL AND hcpcs_cd_1 IS NOT NULL AND clm_from_dt IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1"""

PROVIDER_PROCEDURE_MIX = STAGES + """,
pairs AS (SELECT prf_physn_npi_1, hcpcs_cd_1, CAST(count(*) AS BIGINT) AS claims,
  CAST(sum(line_nch_pmt_amt_1) AS DECIMAL(28,2)) AS paid_total FROM clean WHERE prf_physn_npi_1 IS NOT NULL GROUP BY 1, 2)
SELECT prf_physn_npi_1, hcpcs_cd_1, claims, claims / sum(claims) OVER (PARTITION BY prf_physn_npi_1) AS share, paid_total
FROM pairs QUALIFY hcpcs_cd_1 IS NOT NULL"""

LIABILITY_RATIO_PROFILE = STAGES + """
SELECT hcpcs_cd_1, CAST(count(*) AS BIGINT) AS rated_claims,
  avg(CASE WHEN pt_liability * sign(line_nch_pmt_amt_1) < 0.02 * abs(line_nch_pmt_amt_1) THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS below_share,
  avg(CASE WHEN pt_liability * sign(line_nch_pmt_amt_1) > 0.50 * abs(line_nch_pmt_amt_1) THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS above_share,
  quantile_cont(CAST(pt_liability AS DOUBLE) / CAST(line_nch_pmt_amt_1 AS DOUBLE), 0.5) AS median_ratio
FROM clean WHERE hcpcs_cd_1 IS NOT NULL AND line_nch_pmt_amt_1 IS NOT NULL AND line_nch_pmt_amt_1 <> 0 GROUP BY 1"""

COVERAGE_GAP_BY_STATE = STAGES + """
SELECT sp_state_code, CAST(count(*) AS BIGINT) AS claims,
  CAST(count(*) FILTER (WHERE coverage_mos IS NULL) AS BIGINT) AS missing_coverage,
  CAST(count(*) FILTER (WHERE coverage_mos <= 0) AS BIGINT) AS zero_or_less,
  (count(*) FILTER (WHERE coverage_mos IS NULL) + count(*) FILTER (WHERE coverage_mos <= 0)) / count(*) AS uncovered_share
FROM clean GROUP BY 1"""

# Late delivery merged into the accepted claims: per clm_id the latest received row wins.
MERGED_CTES = f"""{ACCEPTED_CTES.strip()},
{LATE_CTE},
late_distinct AS (SELECT DISTINCT {RAW_COLS}, received_ts FROM late WHERE clm_id IS NOT NULL),
late_latest AS (SELECT * FROM late_distinct QUALIFY received_ts = max(received_ts) OVER (PARTITION BY clm_id)),
late_versions AS (SELECT *, count(*) OVER (PARTITION BY clm_id) AS n_latest FROM late_latest),
merged AS (
  SELECT {RAW_COLS}, CAST(NULL AS TIMESTAMPTZ) AS received_ts FROM accepted
  WHERE clm_id NOT IN (SELECT clm_id FROM late_distinct)
  UNION ALL
  SELECT {RAW_COLS}, received_ts FROM late_versions WHERE n_latest = 1)"""

MERGE_LATE_CLAIMS = f"WITH {MERGED_CTES}\nSELECT * FROM merged"

LATE_CORRECTION_DIFF = f"""WITH {MERGED_CTES}
SELECT m.clm_id, m.received_ts, a.line_nch_pmt_amt_1 AS old_payment, m.line_nch_pmt_amt_1 AS new_payment,
  CAST(m.line_nch_pmt_amt_1 - a.line_nch_pmt_amt_1 AS DECIMAL(19,2)) AS payment_change,
  CAST({' + '.join(f'CAST(m.{c} IS DISTINCT FROM a.{c} AS INTEGER)' for c in RAW_NAMES if c != 'bene_esrd_ind')} AS INTEGER) AS changed_columns
FROM merged m JOIN accepted a ON m.clm_id = a.clm_id WHERE m.received_ts IS NOT NULL"""

CHANGES = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in RAW_NAMES if c != "bene_esrd_ind")
CLAIM_VERSION_HISTORY = f"""WITH {MERGED_CTES},
unclear AS (SELECT clm_id FROM late_distinct GROUP BY clm_id, received_ts HAVING count(*) > 1),
arrived AS (SELECT *, CAST(NULL AS TIMESTAMPTZ) AS received_ts FROM accepted UNION ALL SELECT * FROM late_distinct),
changed AS (
  SELECT *, row_number() OVER w = 1 OR {CHANGES} AS is_new FROM arrived
  WHERE clm_id NOT IN (SELECT clm_id FROM unclear) WINDOW w AS (PARTITION BY clm_id ORDER BY received_ts NULLS FIRST))
SELECT clm_id, CAST(row_number() OVER v AS INTEGER) AS version, received_ts AS valid_from,
  lead(received_ts) OVER v AS valid_to, line_nch_pmt_amt_1 AS payment, lead(clm_id) OVER v IS NULL AS is_current
FROM changed WHERE is_new WINDOW v AS (PARTITION BY clm_id ORDER BY received_ts NULLS FIRST)"""

RESCORED = f"WITH {MERGED_CTES},\nmerged_raw AS (SELECT {RAW_COLS} FROM merged),\n{stages_ctes('merged_raw')}\n"
RESCORE_AFTER_MERGE = RESCORED + "SELECT * FROM calibrated"

PRIORITY_CHANGE_AFTER_MERGE = f"""WITH {MERGED_CTES},
merged_raw AS (SELECT {RAW_COLS} FROM merged),
{stages_ctes('merged_raw')},
before_run AS ({STAGES}SELECT * FROM calibrated)
SELECT coalesce(b.clm_id, a.clm_id) AS clm_id, b.is_priority AS before, a.is_priority AS after,
  b.anomaly_score AS score_before, a.anomaly_score AS score_after
FROM before_run b FULL OUTER JOIN calibrated a ON b.clm_id = a.clm_id
WHERE b.is_priority IS DISTINCT FROM a.is_priority"""

QUEUE_BY_PROVIDER = STAGES + """
SELECT prf_physn_npi_1, CAST(count(*) AS BIGINT) AS claims, CAST(count(*) FILTER (WHERE is_priority) AS BIGINT) AS priority_claims,
  count(*) FILTER (WHERE is_priority) / count(*) AS priority_share,
  CAST(sum(line_nch_pmt_amt_1) FILTER (WHERE is_priority) AS DECIMAL(28,2)) AS priority_paid,
  max(anomaly_score) FILTER (WHERE is_priority) AS max_score
FROM wide WHERE prf_physn_npi_1 IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (WHERE is_priority) > 0"""

PROVIDER_RISK_CHANGE_AFTER_MERGE = f"""WITH {MERGED_CTES},
merged_raw AS (SELECT {RAW_COLS} FROM merged),
{stages_ctes('merged_raw')},
before_risk AS ({STAGES}SELECT * FROM risk)
SELECT coalesce(b.prf_physn_npi_1, a.prf_physn_npi_1) AS prf_physn_npi_1, b.claims_cnt AS claims_before,
  a.claims_cnt AS claims_after, b.risk_score AS risk_before, a.risk_score AS risk_after,
  a.risk_score - b.risk_score AS risk_change
FROM before_risk b FULL OUTER JOIN risk a ON b.prf_physn_npi_1 = a.prf_physn_npi_1"""

def _quality_select(name: str, position: int) -> str:
    dtype = dict(RAW_COLUMNS)[name.lower()].simpleString()
    c = f'CAST("{name}" AS VARCHAR)'
    missing = f"({c} IS NULL OR {c} IN ({MARKERS}))"
    if name.lower() in ("bene_birth_dt", "bene_death_dt", "clm_from_dt", "clm_thru_dt"):
        bad = f"(NOT {missing} AND {c} <> '0' AND ({_date(c)}) IS NULL)"
    elif dtype.startswith("decimal") or dtype in ("int", "bigint"):
        kind = "money" if dtype.startswith("decimal") else dtype
        conformed = _conformed_column("x", kind, c).rsplit(" AS x", 1)[0]
        bad = f"(NOT {missing} AND ({conformed}) IS NULL)"
    else:
        bad = "false"
    return (
        f"SELECT {position} AS pos, '{name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {missing}) AS BIGINT) AS missing, "
        f"CAST(count(*) FILTER (WHERE {bad}) AS BIGINT) AS invalid, "
        f"CAST(count(DISTINCT CASE WHEN NOT {missing} THEN {c} END) AS BIGINT) AS distinct_values FROM claim_extract"
    )


# The extract's stored column names, upper case as delivered.
RAW_QUALITY_REPORT = (
    "SELECT column_name, rows, missing, invalid, distinct_values FROM ("
    + " UNION ALL ".join(_quality_select(n.upper(), i) for i, n in enumerate(RAW_NAMES))
    + ") ORDER BY pos"
)

# One CSV field followed by its comma: a quoted field (doubled quotes inside) or plain text.
CSV_FIELD = '("(?:[^"]|"")*"|[^,]*),'


def _csv_column(name: str, dtype) -> str:
    kind = dtype.simpleString()
    kind = "money" if kind.startswith("decimal") else kind
    pos = f"list_position(header, '{name}')"
    return _conformed_column(name, kind, f"CASE WHEN {pos} > 0 THEN fields[{pos}] END")


INGEST_CSV_DELIVERY = (
    "WITH parsed AS (SELECT file_name, line_no, line, list_transform(regexp_extract_all(line || ',', '"
    + CSV_FIELD.replace("'", "''")
    + "', 1), lambda f: CASE WHEN f LIKE '\"%' THEN replace(f[2:-2], '\"\"', '\"') ELSE f END) AS fields "
    "FROM claim_csv_lines), "
    "headers AS (SELECT file_name, list_transform(fields, lambda x: lower(x)) AS header FROM parsed WHERE line_no = 1), "
    "data AS (SELECT p.fields, h.header FROM parsed p JOIN headers h ON p.file_name = h.file_name "
    "WHERE p.line_no > 1 AND p.line <> '') "
    "SELECT " + ", ".join(_csv_column(n, t) for n, t in RAW_COLUMNS) + " FROM data"
)

CSV_FILE_ROWS = INGEST_CSV_DELIVERY.replace("SELECT p.fields", "SELECT p.file_name, p.fields").replace(" FROM data", ", file_name FROM data")
LOAD_DELIVERIES = f"""WITH {RAW_CTE},
{LATE_CTE},
csv AS ({CSV_FILE_ROWS}),
deliveries AS (
  SELECT 1 AS place, 'claim_extract' AS source, 'claim_extract' AS delivery
  UNION ALL SELECT DISTINCT 2, 'claim_csv_lines', file_name FROM claim_csv_lines
  UNION ALL SELECT DISTINCT 3, 'claim_extract_late', source_batch FROM claim_extract_late),
loaded AS (
  SELECT 1 AS place, 'claim_extract' AS delivery, clm_id, line_nch_pmt_amt_1 AS payment FROM raw
  UNION ALL SELECT 2, file_name, clm_id, line_nch_pmt_amt_1 FROM csv
  UNION ALL SELECT 3, source_batch, clm_id, line_nch_pmt_amt_1 FROM late),
numbered AS (SELECT *, row_number() OVER (ORDER BY place, delivery) AS n FROM deliveries),
rows_of AS (SELECT n, clm_id, payment FROM loaded JOIN numbered USING (place, delivery)),
first_seen AS (SELECT clm_id, min(n) AS n FROM rows_of WHERE clm_id IS NOT NULL GROUP BY clm_id),
new_ones AS (SELECT n, count(*) AS new_claims FROM first_seen GROUP BY n)
SELECT source, delivery, count(r.n) AS rows, count(DISTINCT clm_id) AS claims, coalesce(any_value(new_claims), 0) AS new_claims,
  CAST(sum(payment) AS DECIMAL(28,2)) AS payment_total
FROM numbered d LEFT JOIN rows_of r ON r.n = d.n LEFT JOIN new_ones f ON f.n = d.n GROUP BY source, delivery"""

KEY_SETS = {
    "claims_raw": ("clm_id", "raw"),
    "claims_clean": ("clm_id", "clean"),
    "rule_flags": ("clm_id", "flagged"),
    "provider_risk": ("prf_physn_npi_1", "risk"),
    "claims_scored": ("clm_id", "calibrated"),
}


def _key_audit_of(table: str) -> str:
    key, rows = KEY_SETS[table]
    source = {"claims_raw": "raw", "claims_clean": "raw"}.get(table, "clean")
    lacking = lambda a, b: f"(SELECT count(DISTINCT {key}) FROM {a} WHERE {key} NOT IN (SELECT {key} FROM {b} WHERE {key} IS NOT NULL))"
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {rows}) AS rows,
  (SELECT count(*) FROM {rows} WHERE {key} IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT {key} FROM {rows} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
  {lacking(source, rows)} AS missing_keys, {lacking(rows, source)} AS unexpected_keys"""


# The whole scoring once more for each rule, with that rule left out of the count.
_OFF = [
    f"{r}_off AS ({STAGES.replace(f'CAST({r} AS INTEGER)', '0')} SELECT s.*, p_cut FROM calibrated s CROSS JOIN cutoff)"
    for r in RULE_NAMES
]
RULE_IMPACT = STAGES + ",\n" + ",\n".join(_OFF) + " UNION ALL ".join(
    f"""
SELECT '{r}' AS rule, (SELECT count(*) FROM flagged WHERE {r}) AS flagged, max(o.p_cut) AS p_cut,
  count(*) FILTER (WHERE o.is_priority) AS priority, count(*) FILTER (WHERE w.is_priority AND NOT o.is_priority) AS left_queue,
  count(*) FILTER (WHERE o.is_priority AND NOT w.is_priority) AS entered_queue FROM {r}_off o JOIN calibrated w USING (clm_id)"""
    for r in RULE_NAMES
)

AUDIT_STORED_TABLES = STAGES + " UNION ALL ".join(map(_key_audit_of, KEY_SETS))

# Final results of the stream jobs once the whole table has arrived.
STREAM_RULE_FLAGS = f"""WITH {RAW_CTE}
SELECT clm_id,
  coalesce(coalesce(plan_cvrg_mos_num, bene_hi_cvrage_tot_mons), 0) <= 0 AS rule_cov,
  coalesce((lower(substr(hcpcs_cd_1, 1, 3)) = 'dia' OR hcpcs_cd_1 IN ({DIALYSIS})), false)
    AND sp_chrnkidn IS DISTINCT FROM 1 AS rule_mismatch,
  coalesce(line_nch_pmt_amt_1 IS NOT NULL AND line_nch_pmt_amt_1 <> 0 AND (
    (coalesce(line_bene_ptb_ddctbl_amt_1, 0) + coalesce(line_coinsrnc_amt_1, 0)) * sign(line_nch_pmt_amt_1) < 0.02 * abs(line_nch_pmt_amt_1)
    OR (coalesce(line_bene_ptb_ddctbl_amt_1, 0) + coalesce(line_coinsrnc_amt_1, 0)) * sign(line_nch_pmt_amt_1) > 0.50 * abs(line_nch_pmt_amt_1)), false) AS rule_liability
FROM raw WHERE clm_id IS NOT NULL"""

STREAM_PROVIDER_TOTALS = f"""WITH {RAW_CTE}
SELECT prf_physn_npi_1, CAST(count(*) AS BIGINT) AS rows, CAST(count(line_nch_pmt_amt_1) AS BIGINT) AS paid_rows,
  CAST(sum(line_nch_pmt_amt_1) AS DECIMAL(28,2)) AS paid_total
FROM raw WHERE prf_physn_npi_1 IS NOT NULL GROUP BY 1"""

STREAM_RECEIVED_DAILY = f"""WITH {LATE_CTE}
SELECT CAST(timezone('UTC', received_ts) AS DATE) AS received_day, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT clm_id) AS BIGINT) AS distinct_claims, CAST(sum(line_nch_pmt_amt_1) AS DECIMAL(28,2)) AS paid_total
FROM late GROUP BY 1"""

STREAM_DEDUP_DELIVERIES = f"""WITH {LATE_CTE},
delivered AS (SELECT DISTINCT * FROM claim_extract_late)
SELECT {', '.join(_conformed_column(n, ('money' if t.simpleString().startswith('decimal') else t.simpleString()), None if n == 'bene_esrd_ind' else n) for n, t in RAW_COLUMNS)},
  source_batch, received_ts
FROM delivered"""

STREAM_SCORE_AGAINST_BASELINE = STAGES + f""",
{LATE_CTE},
late_feat AS (
  SELECT l.clm_id, l.received_ts, l.prf_physn_npi_1, l.hcpcs_cd_1, l.line_nch_pmt_amt_1,
    CAST(coalesce(l.line_bene_ptb_ddctbl_amt_1, 0) + coalesce(l.line_coinsrnc_amt_1, 0) AS DECIMAL(18,2)) AS liab,
    coalesce(l.plan_cvrg_mos_num, l.bene_hi_cvrage_tot_mons) AS cov, l.sp_chrnkidn AS ckd
  FROM late l WHERE l.clm_id IS NOT NULL)
SELECT f.clm_id, f.received_ts,
  coalesce(q.q3c > q.q1c AND CAST(CAST(f.line_nch_pmt_amt_1 * 100 AS BIGINT) AS DOUBLE) > q.q3c + 3 * (q.q3c - q.q1c), false) AS rule_upcode,
  CASE WHEN b.provider_p95 <> 0 THEN greatest(CAST(0 AS DOUBLE),
    CAST(f.line_nch_pmt_amt_1 AS DOUBLE) - coalesce(b.provider_p95, CAST(0 AS DOUBLE))) / b.provider_p95 END AS resid_ratio,
  coalesce(f.cov, 0) <= 0 AS rule_cov,
  coalesce((lower(substr(f.hcpcs_cd_1, 1, 3)) = 'dia' OR f.hcpcs_cd_1 IN ({DIALYSIS})), false) AND f.ckd IS DISTINCT FROM 1 AS rule_mismatch,
  coalesce(f.line_nch_pmt_amt_1 IS NOT NULL AND f.line_nch_pmt_amt_1 <> 0 AND (
    f.liab * sign(f.line_nch_pmt_amt_1) < 0.02 * abs(f.line_nch_pmt_amt_1)
    OR f.liab * sign(f.line_nch_pmt_amt_1) > 0.50 * abs(f.line_nch_pmt_amt_1)), false) AS rule_liability
FROM late_feat f LEFT JOIN quartiles q ON f.hcpcs_cd_1 = q.hcpcs_cd_1
LEFT JOIN baseline b ON f.prf_physn_npi_1 = b.prf_physn_npi_1"""

QUERIES: dict[str, str] = {
    "ingest_extract": INGEST_EXTRACT,
    "ingest_restart": INGEST_EXTRACT,
    "stream_ingest_extract": INGEST_EXTRACT,
    "ingest_late_delivery": INGEST_LATE_DELIVERY,
    "ingest_csv_delivery": INGEST_CSV_DELIVERY,
    "load_deliveries": LOAD_DELIVERIES,
    "duplicate_billing": DUPLICATE_BILLING,
    "rule_impact": RULE_IMPACT,
    "audit_stored_tables": AUDIT_STORED_TABLES,
    "claim_version_history": CLAIM_VERSION_HISTORY,
    "header_drift_report": HEADER_DRIFT_REPORT,
    "dataset_preview": DATASET_PREVIEW,
    "key_audit": KEY_AUDIT,
    "quarantine_key_conflicts": QUARANTINE_KEY_CONFLICTS,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS,
    "beneficiary_conflicts": BENEFICIARY_CONFLICTS,
    "date_anomalies": DATE_ANOMALIES,
    "raw_quality_report": RAW_QUALITY_REPORT,
    "clean_claims": CLEAN_CLAIMS,
    "provider_baseline": PROVIDER_BASELINE,
    "procedure_quartiles": PROCEDURE_QUARTILES,
    "rule_overlap": RULE_OVERLAP,
    "stream_overlap_alerts": RULE_OVERLAP,
    "rule_coverage": RULE_COVERAGE,
    "rule_mismatch": RULE_MISMATCH,
    "rule_upcoding": RULE_UPCODING,
    "rule_liability": RULE_LIABILITY,
    "flag_claims": FLAG_CLAIMS,
    "provider_profile": PROVIDER_PROFILE,
    "provider_scaled_features": PROVIDER_SCALED_FEATURES,
    "provider_risk": PROVIDER_RISK,
    "provider_risk_continuous": PROVIDER_RISK_CONTINUOUS,
    "claim_residuals": CLAIM_RESIDUALS,
    "score_components": SCORE_COMPONENTS,
    "score_claims": SCORE_CLAIMS,
    "score_cutoff": SCORE_CUTOFF,
    "calibrate_priority": CALIBRATE_PRIORITY,
    "full_refresh": CALIBRATE_PRIORITY,
    "kpis": KPIS,
    "publish_dashboard_tables": KPIS,
    "top_providers": TOP_PROVIDERS,
    "state_trends": STATE_TRENDS,
    "priority_queue": PRIORITY_QUEUE,
    "high_flag_providers": HIGH_FLAG_PROVIDERS,
    "rule_cooccurrence": RULE_COOCCURRENCE,
    "provider_rule_breakdown": PROVIDER_RULE_BREAKDOWN,
    "procedure_upcoding_summary": PROCEDURE_UPCODING_SUMMARY,
    "beneficiary_risk_summary": BENEFICIARY_RISK_SUMMARY,
    "provider_month_trend": PROVIDER_MONTH_TREND,
    "state_top_providers": STATE_TOP_PROVIDERS,
    "score_deciles": SCORE_DECILES,
    "priority_sweep": PRIORITY_SWEEP,
    "overlap_episodes": OVERLAP_EPISODES,
    "queue_by_provider": QUEUE_BY_PROVIDER,
    "provider_risk_change_after_merge": PROVIDER_RISK_CHANGE_AFTER_MERGE,
    "dialysis_ckd_summary": DIALYSIS_CKD_SUMMARY,
    "county_payment_baseline": COUNTY_PAYMENT_BASELINE,
    "provider_procedure_mix": PROVIDER_PROCEDURE_MIX,
    "liability_ratio_profile": LIABILITY_RATIO_PROFILE,
    "coverage_gap_by_state": COVERAGE_GAP_BY_STATE,
    "merge_late_claims": MERGE_LATE_CLAIMS,
    "late_correction_diff": LATE_CORRECTION_DIFF,
    "rescore_after_merge": RESCORE_AFTER_MERGE,
    "process_late_delivery": RESCORE_AFTER_MERGE,
    "priority_change_after_merge": PRIORITY_CHANGE_AFTER_MERGE,
    "stream_rule_flags": STREAM_RULE_FLAGS,
    "stream_provider_totals": STREAM_PROVIDER_TOTALS,
    "stream_received_daily": STREAM_RECEIVED_DAILY,
    "stream_dedup_deliveries": STREAM_DEDUP_DELIVERIES,
    "stream_score_against_baseline": STREAM_SCORE_AGAINST_BASELINE,
}
