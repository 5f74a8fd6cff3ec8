import pandas as pd

from riskframe.operators import profiling, reports
from riskframe.plans import profiling as jobs
from oracle import assert_matches_sql, duckdb_rows


def test_reports_match_sql(spark, sf_dir):
    assert_matches_sql(jobs.gender_counts(spark, sf_dir), sf_dir, reports.GENDER_COUNTS_SQL)
    assert_matches_sql(jobs.mean_applicant_age(spark, sf_dir), sf_dir, reports.MEAN_APPLICANT_AGE_SQL)
    assert_matches_sql(jobs.higher_education_share(spark, sf_dir), sf_dir, reports.HIGHER_EDUCATION_SHARE_SQL)
    assert_matches_sql(jobs.contract_type_counts(spark, sf_dir), sf_dir, reports.CONTRACT_TYPE_COUNTS_SQL)
    assert_matches_sql(jobs.mean_credit_age_months(spark, sf_dir), sf_dir, reports.MEAN_CREDIT_AGE_MONTHS_SQL)
    assert_matches_sql(jobs.preview_rows(spark, sf_dir), sf_dir, reports.PREVIEW_ROWS_SQL)


def test_share_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([("a",)] * 49 + [("b",)] * 1951, "name_education_type string")
    rows = {r[0]: r.share_pct for r in reports.higher_education_share(df).collect()}
    assert rows["a"] == 2.5  # 49 / 2000 = 0.0245 -> 0.025
    assert rows["b"] == 97.6


def test_key_audits_match_sql(spark, sf_dir):
    assert_matches_sql(jobs.primary_key_audit(spark, sf_dir), sf_dir, profiling.PRIMARY_KEY_AUDIT_SQL)
    assert_matches_sql(jobs.foreign_key_audit(spark, sf_dir), sf_dir, profiling.FOREIGN_KEY_AUDIT_SQL)


def test_column_profile_against_pandas(spark, sf_dir):
    pdf = pd.read_parquet(f"{sf_dir}/applications.parquet")
    got = {r.column_name: r for r in jobs.column_profile(spark, sf_dir).collect()}
    assert len(got) == len(pdf.columns)
    for i, c in enumerate(pdf.columns):
        r = got[c]
        assert r.position == i + 1 and r.rows == len(pdf)
        assert r.non_null == int(pdf[c].notna().sum()) and r.nulls == int(pdf[c].isna().sum())


def test_storage_types_by_hand(spark):
    df = spark.createDataFrame(
        [(1, 5, 40000, 3000000000, 1.5, "ab", "x", None, True), (2, -7, 3, 1, None, "cd", "xyz", None, False)],
        "sk_id_curr long, small int, mid int, big long, f double, fixed string, var string, empty string, b boolean",
    )
    got = {r.column_name: (r.sql_type, r.not_null) for r in profiling.storage_types(df).collect()}
    assert got == {
        "sk_id_curr": ("bigint", True), "small": ("smallint", True), "mid": ("integer", True),
        "big": ("bigint", True), "f": ("real", False), "fixed": ("char(2)", True),
        "var": ("varchar(3)", True), "empty": ("varchar(1)", False), "b": ("boolean", True),
    }


def test_schema_definition_text(spark, sf_dir):
    rows = {r.table_name: r for r in jobs.schema_from_profile(spark, sf_dir).collect()}
    assert set(rows) == {"applications", "bureau", "bureau_balance", "previous_applications",
                         "pos_cash_balance", "installments_payments", "credit_card_balance"}
    bb = rows["bureau_balance"]
    assert bb.column_count == 3
    assert bb.ddl == "CREATE TABLE bureau_balance (\n  sk_id_bureau bigint NOT NULL,\n  months_balance smallint NOT NULL,\n  status char(1) NOT NULL);"


def test_distinct_values_against_pandas(spark, sf_dir):
    pdf = pd.read_parquet(f"{sf_dir}/applications.parquet")
    got = {r.column_name: r for r in jobs.distinct_values(spark, sf_dir).collect()}
    strings = [c for c in pdf.columns if pdf[c].dtype == object]
    assert set(got) == set(strings)
    for c in strings:
        vals = sorted(pdf[c].dropna().unique())
        assert list(got[c]["values"]) == vals and got[c].n_distinct == len(vals)


def test_dictionary_lookup(spark, sf_dir):
    out = jobs.dictionary_lookup(spark, sf_dir)
    _, rows = duckdb_rows(sf_dir, "SELECT COUNT(*) FROM field_descriptions")
    apps_cols = pd.read_parquet(f"{sf_dir}/applications.parquet").columns
    assert set(r.column_name for r in out.collect()) == set(apps_cols)
    fd = pd.read_parquet(f"{sf_dir}/field_descriptions.parquet")
    norm = fd.row_name.str.strip().str.lower()
    expected = sum(max(1, int((norm == c).sum())) for c in apps_cols)
    assert out.count() == expected
