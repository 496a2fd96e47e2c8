from pyspark.sql import functions as F
from airledger.operators.cleaning import TRANSFORM_COLUMNS, transform_readings
from airledger.plans import pipelines, warehouse
from airledger.sources.tables import READING_COLUMNS, read_table
from tests.compare import data_dir
from tests.fixtures import fixture_readings, fixture_stations


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cleaned_csv_round_trip_keeps_every_column(spark, tmp_path):
    transformed = transform_readings(fixture_stations(spark), fixture_readings(spark))
    out = str(tmp_path / "cleaned")
    pipelines.write_csv(transformed, out)
    back = warehouse.read_cleaned_csv(spark, out)
    assert back.columns == TRANSFORM_COLUMNS
    assert rows(back.select(*[F.col(c) for c in TRANSFORM_COLUMNS])) == rows(transformed)


def test_tables_without_optional_columns_still_load(spark, tmp_path):
    from airledger.plans import jobs
    src = data_dir("sf0.001")
    out = tmp_path / "thin"
    out.mkdir()
    for name in ("stations", "readings"):
        df = read_table(spark, src, name)
        drop = {"stations": ["timezone", "provider_name", "parameters"], "readings": ["coverage"]}[name]
        df.drop(*drop).write.parquet(str(out / f"{name}.parquet"))
    transformed = jobs.transform_readings(spark, str(out))
    assert transformed.count() == jobs.transform_readings(spark, src).count()
    assert transformed.where("coverage IS NOT NULL").count() == 0


def test_audit_collected_during_the_write_equals_stage_counts(spark, tmp_path):
    from airledger.operators import cleaning
    st, rd = read_table(spark, data_dir("odd"), "stations"), read_table(spark, data_dir("odd"), "readings")
    observed = cleaning.ObservedTransform(st, rd)
    observed.result.write.format("noop").mode("overwrite").save()
    assert rows(observed.audit()) == rows(cleaning.stage_counts(st, rd))


def test_cleaned_extract_is_compressed_and_whole(spark, tmp_path):
    st, rd = read_table(spark, data_dir("odd"), "stations"), read_table(spark, data_dir("odd"), "readings")
    cleaned = pipelines.transform(spark, st, rd, str(tmp_path))
    files = list((tmp_path / "cleaned_csv").glob("part-*"))
    assert files and all(f.name.endswith(".csv.gz") for f in files)
    assert rows(warehouse.read_cleaned_csv(spark, f"{tmp_path}/cleaned_csv")) == rows(cleaned)
