"""Cleaning and imputation of the applications table.

Fitted values (modes, medians, model predictions) are computed once as distributed aggregates;
only the fitted constants reach the driver, and filling is a plain projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ..functions.columns import clip_upper, null_if_above
from ..functions.quantiles import exact_median

# Placeholder codes that mean "unknown".
UNKNOWN_CODE = "XNA"
NOT_EMPLOYED_DAYS = 365243

# Values above these limits are implausible and become NULL.
OUTLIER_LIMITS = {
    "amt_req_credit_bureau_qrt": 10,
    "obs_30_cnt_social_circle": 30,
    "obs_60_cnt_social_circle": 30,
}
# Values above these caps are set to the cap.
UPPER_CAPS = {
    "amt_income_total": 1e6,
    "region_population_relative": 0.05,
    "own_car_age": 70,
    "cnt_children": 6,
    "cnt_fam_members": 7,
}
# Income types for which missing occupation, organisation and employment are expected.
NOT_WORKING_INCOME_TYPES = ("Pensioner", "Unemployed")
DEFAULT_OCCUPATION = "Working"

BUREAU_REQUEST_COLUMNS = tuple(
    f"amt_req_credit_bureau_{p}" for p in ("hour", "day", "week", "mon", "qrt", "year")
)
SOCIAL_CIRCLE_COLUMNS = (
    "obs_30_cnt_social_circle", "def_30_cnt_social_circle",
    "obs_60_cnt_social_circle", "def_60_cnt_social_circle",
)
EXTERNAL_SCORE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")
MODE_FILL_COLUMNS = ("own_car_age",) + EXTERNAL_SCORE_COLUMNS + BUREAU_REQUEST_COLUMNS + SOCIAL_CIRCLE_COLUMNS
# Columns with few gaps that the full preparation also fills with their mode.
SMALL_GAP_COLUMNS = ("amt_annuity", "code_gender", "cnt_fam_members", "days_last_phone_change", "name_type_suite")
MEDIAN_FILL_COLUMNS = ("ext_source_3", "amt_annuity")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _replace(df: DataFrame, exprs: dict) -> DataFrame:
    """Replace columns in place (keeping order) by the given expressions."""
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def sentinels_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """'XNA' in the given (default: all string) columns and 365243 employment days become NULL."""
    cols = columns if columns is not None else string_columns(df)
    exprs = {c: F.when(F.col(c) == UNKNOWN_CODE, F.lit(None)).otherwise(F.col(c)) for c in cols}
    if "days_employed" in df.columns:
        e = F.col("days_employed")
        exprs["days_employed"] = F.when(e == NOT_EMPLOYED_DAYS, F.lit(None)).otherwise(e)
    return _replace(df, exprs)


def outliers_to_null(df: DataFrame, limits: dict = OUTLIER_LIMITS) -> DataFrame:
    return _replace(df, {c: null_if_above(c, lim) for c, lim in limits.items() if c in df.columns})


def clip_caps(df: DataFrame, caps: dict = UPPER_CAPS) -> DataFrame:
    return _replace(df, {c: clip_upper(c, cap) for c, cap in caps.items() if c in df.columns})


def with_bureau_missing_flag(df: DataFrame) -> DataFrame:
    """flag_credit_bureau_nan = 1 where the yearly bureau-request count is missing."""
    return df.withColumn("flag_credit_bureau_nan", F.col("amt_req_credit_bureau_year").isNull().cast("int"))


def clean_sentinels_and_outliers(apps: DataFrame, sentinel_columns: list[str] | None = None) -> DataFrame:
    """Placeholders and implausible values to NULL, caps applied, missing-bureau flag added."""
    flagged = with_bureau_missing_flag(apps)
    return clip_caps(outliers_to_null(sentinels_to_null(flagged, sentinel_columns)))


def fill_not_working(df: DataFrame) -> DataFrame:
    """For pensioners and the unemployed, missing occupation and organisation become 'XNA' and
    missing employment days become 0; then remaining missing occupations become 'Working'."""
    nw = F.col("name_income_type").isin(*NOT_WORKING_INCOME_TYPES)
    occ = F.when(nw, F.coalesce(F.col("occupation_type"), F.lit(UNKNOWN_CODE))).otherwise(F.col("occupation_type"))
    return _replace(df, {
        "occupation_type": F.coalesce(occ, F.lit(DEFAULT_OCCUPATION)),
        "organization_type": F.when(nw, F.coalesce(F.col("organization_type"), F.lit(UNKNOWN_CODE))).otherwise(F.col("organization_type")),
        "days_employed": F.when(nw, F.coalesce(F.col("days_employed"), F.lit(0))).otherwise(F.col("days_employed")),
    })


def occupation_fill(apps: DataFrame) -> DataFrame:
    cleaned = sentinels_to_null(apps, ["organization_type"])
    return fill_not_working(cleaned)


def column_modes(df: DataFrame, columns) -> dict:
    """Most frequent non-null value of each column, the smallest on ties; None if all NULL.

    Columns of one kind (numeric or string) are unpivoted into (column, value) pairs and
    counted in one distributed aggregation; a second small aggregation per column keeps the
    value with the largest count. Only one value per column reaches the driver.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    groups = {
        "double": [c for c in columns if isinstance(fields[c], NumericType)],
        "string": [c for c in columns if not isinstance(fields[c], NumericType)],
    }
    modes = {c: None for c in columns}
    for kind, cols in groups.items():
        if not cols:
            continue
        long = df.select(*[F.col(c).cast(kind).alias(c) for c in cols]).unpivot(
            [], cols, "column_name", "value"
        ).where(F.col("value").isNotNull())
        counts = long.groupBy("column_name", "value").count()
        best = counts.groupBy("column_name").agg(
            F.min(F.struct((-F.col("count")).alias("k"), F.col("value").alias("v"))).getField("v").alias("mode")
        )
        for name, value in best.collect():
            modes[name] = value
    return modes


def fill_values(df: DataFrame, values: dict) -> DataFrame:
    """coalesce(column, value) for each fitted value that exists, keeping column types."""
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = {c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in values.items() if v is not None}
    return _replace(df, exprs)


def mode_fill(df: DataFrame, columns=MODE_FILL_COLUMNS) -> DataFrame:
    return fill_values(df, column_modes(df, list(columns)))


def median_fill(df: DataFrame, columns=MEDIAN_FILL_COLUMNS) -> DataFrame:
    return fill_values(df, {c: exact_median(df, c) for c in columns})


def building_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.endswith(("_avg", "_mode", "_medi"))]


def preparation_mode_columns(df: DataFrame) -> list[str]:
    """Every column the full preparation fills with its mode, in a stable order."""
    cols = ["own_car_age"] + building_columns(df) + list(BUREAU_REQUEST_COLUMNS) + list(SOCIAL_CIRCLE_COLUMNS)
    cols += list(EXTERNAL_SCORE_COLUMNS) + list(SMALL_GAP_COLUMNS)
    seen, out = set(), []
    for c in cols:
        if c in df.columns and c not in seen:
            seen.add(c)
            out.append(c)
    return out


MODE_FILL_SQL = """
WITH long AS (
  UNPIVOT (SELECT {cols} FROM applications) ON {names} INTO NAME column_name VALUE value
), counts AS (
  SELECT column_name, value, COUNT(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2
), modes AS (
  SELECT column_name, arg_min(value, (-n, value)) AS m FROM counts GROUP BY 1
)
SELECT a.sk_id_curr, {filled} FROM applications a
""".format(
    cols=", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MODE_FILL_COLUMNS),
    names=", ".join(MODE_FILL_COLUMNS),
    filled=", ".join(f"COALESCE(a.{c}, (SELECT m FROM modes WHERE column_name = '{c}')) AS {c}" for c in MODE_FILL_COLUMNS),
)

SENTINEL_OUTLIER_CLEANING_SQL = """
SELECT sk_id_curr,
  CASE WHEN code_gender = 'XNA' THEN NULL ELSE code_gender END AS code_gender,
  CASE WHEN organization_type = 'XNA' THEN NULL ELSE organization_type END AS organization_type,
  CASE WHEN days_employed = 365243 THEN NULL ELSE days_employed END AS days_employed,
  CASE WHEN amt_req_credit_bureau_qrt > 10 THEN NULL ELSE amt_req_credit_bureau_qrt END AS amt_req_credit_bureau_qrt,
  CASE WHEN obs_30_cnt_social_circle > 30 THEN NULL ELSE obs_30_cnt_social_circle END AS obs_30_cnt_social_circle,
  CASE WHEN obs_60_cnt_social_circle > 30 THEN NULL ELSE obs_60_cnt_social_circle END AS obs_60_cnt_social_circle,
  CASE WHEN amt_income_total > 1000000 THEN 1000000.0 ELSE amt_income_total END AS amt_income_total,
  CASE WHEN region_population_relative > 0.05 THEN 0.05 ELSE region_population_relative END AS region_population_relative,
  CASE WHEN own_car_age > 70 THEN 70.0 ELSE own_car_age END AS own_car_age,
  CASE WHEN cnt_children > 6 THEN 6 ELSE cnt_children END AS cnt_children,
  CASE WHEN cnt_fam_members > 7 THEN 7.0 ELSE cnt_fam_members END AS cnt_fam_members,
  CASE WHEN amt_req_credit_bureau_year IS NULL THEN 1 ELSE 0 END AS flag_credit_bureau_nan
FROM applications
"""

OCCUPATION_FILL_SQL = """
WITH c AS (
  SELECT sk_id_curr, name_income_type, occupation_type,
         CASE WHEN organization_type = 'XNA' THEN NULL ELSE organization_type END AS organization_type,
         CASE WHEN days_employed = 365243 THEN NULL ELSE days_employed END AS days_employed
  FROM applications
)
SELECT sk_id_curr,
  COALESCE(CASE WHEN name_income_type IN ('Pensioner', 'Unemployed') THEN COALESCE(occupation_type, 'XNA') ELSE occupation_type END, 'Working') AS occupation_type,
  CASE WHEN name_income_type IN ('Pensioner', 'Unemployed') THEN COALESCE(organization_type, 'XNA') ELSE organization_type END AS organization_type,
  CASE WHEN name_income_type IN ('Pensioner', 'Unemployed') THEN COALESCE(days_employed, 0) ELSE days_employed END AS days_employed
FROM c
"""

MEDIAN_FILL_SQL = """
SELECT sk_id_curr,
  COALESCE(ext_source_3, (SELECT median(ext_source_3) FROM applications)) AS ext_source_3,
  COALESCE(amt_annuity, (SELECT median(amt_annuity) FROM applications)) AS amt_annuity
FROM applications
"""
