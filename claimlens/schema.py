"""Column layouts of the raw claim table and the stage tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(28, 2)

# The 43 raw columns in delivery order, with their conformed types.
RAW_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("desynpuf_id", T.StringType()),
    ("bene_birth_dt", T.StringType()),
    ("bene_death_dt", T.StringType()),
    ("bene_sex_ident_cd", T.StringType()),
    ("bene_race_cd", T.StringType()),
    ("bene_esrd_ind", T.StringType()),
    ("sp_state_code", T.StringType()),
    ("bene_county_cd", T.StringType()),
    ("bene_hi_cvrage_tot_mons", T.IntegerType()),
    ("bene_smi_cvrage_tot_mons", T.IntegerType()),
    ("bene_hmo_cvrage_tot_mons", T.IntegerType()),
    ("plan_cvrg_mos_num", T.IntegerType()),
    ("sp_alzhdmta", T.IntegerType()),
    ("sp_chf", T.IntegerType()),
    ("sp_chrnkidn", T.IntegerType()),
    ("sp_cncr", T.IntegerType()),
    ("sp_copd", T.IntegerType()),
    ("sp_depressn", T.IntegerType()),
    ("sp_diabetes", T.IntegerType()),
    ("sp_ischmcht", T.IntegerType()),
    ("sp_osteoprs", T.IntegerType()),
    ("sp_ra_oa", T.IntegerType()),
    ("sp_strketia", T.IntegerType()),
    ("medreimb_ip", MONEY),
    ("benres_ip", MONEY),
    ("pppymt_ip", MONEY),
    ("medreimb_op", MONEY),
    ("benres_op", MONEY),
    ("pppymt_op", MONEY),
    ("medreimb_car", MONEY),
    ("benres_car", MONEY),
    ("pppymt_car", MONEY),
    ("clm_id", T.LongType()),
    ("clm_from_dt", T.StringType()),
    ("clm_thru_dt", T.StringType()),
    ("icd9_dgns_cd_1", T.StringType()),
    ("prf_physn_npi_1", T.LongType()),
    ("hcpcs_cd_1", T.StringType()),
    ("line_nch_pmt_amt_1", MONEY),
    ("line_bene_ptb_ddctbl_amt_1", MONEY),
    ("line_coinsrnc_amt_1", MONEY),
    ("line_prcsg_ind_cd_1", T.StringType()),
    ("line_icd9_dgns_cd_1", T.StringType()),
)

RAW_NAMES: tuple[str, ...] = tuple(name for name, _ in RAW_COLUMNS)
RAW_TYPES: dict[str, T.DataType] = dict(RAW_COLUMNS)
DATE_TEXT_COLUMNS = ("bene_birth_dt", "bene_death_dt", "clm_from_dt", "clm_thru_dt")


def struct_of(columns: tuple[tuple[str, T.DataType], ...]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


RAW_SCHEMA = struct_of(RAW_COLUMNS)

CLEAN_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("clm_id", T.LongType()),
    ("bene_id", T.StringType()),
    ("prf_physn_npi_1", T.LongType()),
    ("sp_state_code", T.StringType()),
    ("bene_county_cd", T.StringType()),
    ("age", T.IntegerType()),
    ("sex", T.StringType()),
    ("race", T.StringType()),
    ("coverage_mos", T.IntegerType()),
    ("chronic_ckd", T.IntegerType()),
    ("clm_from_dt", T.DateType()),
    ("clm_thru_dt", T.DateType()),
    ("los_days", T.IntegerType()),
    ("icd9_dgns_cd_1", T.StringType()),
    ("hcpcs_cd_1", T.StringType()),
    ("line_nch_pmt_amt_1", MONEY),
    ("pt_liability", MONEY),
    ("total_reimb", MONEY),
    ("provider_median", T.DoubleType()),
    ("provider_p95", T.DoubleType()),
    ("amt_to_p95_ratio", T.DoubleType()),
)
CLEAN_NAMES = tuple(n for n, _ in CLEAN_COLUMNS)

RULE_NAMES = ("rule_dup", "rule_cov", "rule_mismatch", "rule_upcode", "rule_liability")
FLAG_NAMES = ("clm_id",) + RULE_NAMES + ("rule_count",)

RISK_NAMES = (
    "prf_physn_npi_1",
    "claims_cnt",
    "median_payment",
    "flag_rate",
    "unique_hcpcs_cnt",
    "risk_score",
)
SCORED_NAMES = ("clm_id", "anomaly_score", "rule_count", "is_priority")


FLAG_COLUMNS: tuple[tuple[str, T.DataType], ...] = (("clm_id", T.LongType()),) + tuple(
    (r, T.BooleanType()) for r in RULE_NAMES
) + (("rule_count", T.IntegerType()),)
RISK_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("prf_physn_npi_1", T.LongType()),
    ("claims_cnt", T.IntegerType()),
    ("median_payment", T.DoubleType()),
    ("flag_rate", T.DoubleType()),
    ("unique_hcpcs_cnt", T.IntegerType()),
    ("risk_score", T.DoubleType()),
)
SCORED_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("clm_id", T.LongType()),
    ("anomaly_score", T.DoubleType()),
    ("rule_count", T.IntegerType()),
    ("is_priority", T.BooleanType()),
)

# The five stage tables and their layouts.
STAGE_TABLES: dict[str, T.StructType] = {
    "claims_raw": RAW_SCHEMA,
    "claims_clean": struct_of(CLEAN_COLUMNS),
    "rule_flags": struct_of(FLAG_COLUMNS),
    "provider_risk": struct_of(RISK_COLUMNS),
    "claims_scored": struct_of(SCORED_COLUMNS),
}
