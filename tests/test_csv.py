import pytest

from riskframe.plans import profiling as jobs


def test_csv_export_round_trip(spark, sf_dir):
    back = jobs.csv_export(spark, sf_dir)
    src = spark.read.parquet(f"{sf_dir}/bureau_balance.parquet")
    assert back.columns == ["sk_id_bureau", "months_balance", "status"]
    assert [f.dataType for f in back.schema.fields] == [src.schema[c].dataType for c in back.columns]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.select(*back.columns).collect()))


def test_csv_export_header_and_existing_folder(spark, sf_dir, tmp_path):
    target = str(tmp_path / "out")
    back = jobs.csv_export(spark, sf_dir, target)
    assert back.count() == spark.read.parquet(f"{sf_dir}/bureau_balance.parquet").count()
    header = open(next(p for p in (tmp_path / "out").iterdir() if p.name.endswith(".csv"))).readline().strip()
    assert header == "sk_id_bureau,months_balance,status"
    # A folder the job did not create is never replaced.
    with pytest.raises(Exception):
        jobs.csv_export(spark, sf_dir, target)


def test_csv_replace_of_own_folder(spark, sf_dir, tmp_path):
    from riskframe.sources import csv_io

    df = spark.read.parquet(f"{sf_dir}/bureau_balance.parquet")
    target = str(tmp_path / "own")
    csv_io.write_csv(df.limit(5), target, ["sk_id_bureau", "months_balance", "status"])
    csv_io.write_csv(df, target, ["sk_id_bureau", "months_balance", "status"], replace=True)
    assert spark.read.option("header", True).csv(target).count() == df.count()


def test_csv_encodings(spark, tmp_path):
    from riskframe.sources import csv_io

    latin = tmp_path / "latin.csv"
    latin.write_bytes("name,n\nJos\xe9,1\n".encode("latin-1"))
    cols = [("name", "string"), ("n", "int")]
    assert csv_io.read_csv(spark, str(latin), cols, encoding="ISO-8859-1").first().name == "José"
    # Made-up bytes that are not valid UTF-8, for the test.
    bad = tmp_path / "bad.csv"
    bad.write_bytes(b"name,n\nab\xffc,2\n")
    assert csv_io.read_csv(spark, str(bad), cols, drop_invalid_bytes=True).first().name == "abc"


def test_odd_texts_survive_and_large_files_split(spark, tmp_path):
    from riskframe.sources import csv_io

    texts = ["\u0001", "", None, 'say "yes"', '"', " a ", "x,y", "tab\tend"]
    for name, rows in (("flat", texts), ("broken", [*texts, 'line\n"break"', "\n"])):
        target = str(tmp_path / name)
        csv_io.write_csv(spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "n int, t string").coalesce(1), target, ["n", "t"])
        back = csv_io.read_csv(spark, target, [("n", "int"), ("t", "string")])
        assert [r.t for r in back.orderBy("n").collect()] == rows
    large = str(tmp_path / "large")
    csv_io.write_csv(spark.range(200_000).selectExpr("id", "'word' AS t").coalesce(1), large, ["id", "t"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300k")
    try:
        back = csv_io.read_csv(spark, large, [("id", "bigint"), ("t", "string")])
        assert back.rdd.getNumPartitions() > 4 and back.agg({"id": "sum"}).first()[0] == 199_999 * 100_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
