"""The warehouse on the test tables: unique keys, reports over written tables, streams, archives, durations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermart.functions.temporal import days_between
from ordermart.operators.geolocation import LAT, LNG, ZIP, complete_points, exact_medians
from ordermart.operators.cleaning import CLEANERS
from ordermart.operators.keys import assign_surrogate_keys
from ordermart.plans import jobs
from ordermart.plans.end_to_end import publish_run
from ordermart.plans.processing import process_bundle
from ordermart.plans.warehouse import build_warehouse
from ordermart.sources.landing import read_landing
from ordermart.sources.processed import read_processed
from ordermart.specs import DATASETS


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def warehouse(spark, folder):
    return build_warehouse(spark, folder)


@pytest.fixture(params=["true", "false"])
def exchange_reuse(spark, request):
    """Results may not depend on whether Spark reuses a shuffle."""
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    yield
    spark.conf.unset("spark.sql.exchange.reuse")


def test_keys_of_wide_rows_are_unique(spark, exchange_reuse):
    rows = spark.range(60_000).select(F.sha2(F.col("id").cast("string"), 256).alias("natural"), F.col("id").alias("other"))
    keys = assign_surrogate_keys(rows, None, "natural", "sk").collect()
    assert sorted(r["sk"] for r in keys) == list(range(1, 60_001))
    assert len({r["natural"] for r in keys}) == 60_000


def test_fact_keys_are_those_of_the_dimensions(warehouse):
    fact, customers = warehouse.star["fact_order_item"], warehouse.star["dim_customer"]
    assert customers.select("customer_key").distinct().count() == customers.count() > 2000
    orders = warehouse.operational["orders"].select("order_id", "customer_id")
    matched = fact.join(orders, "order_id").join(customers, ["customer_id", "customer_key"])
    assert matched.count() == fact.count() > 0


@pytest.mark.parametrize("most", [1_000_000, 1])
def test_medians_equal_sparks_own(spark, folder, exchange_reuse, most):
    points = complete_points(CLEANERS["geolocation"](spark.read.parquet(f"{folder}/raw_geolocation.parquet")))
    got = {tuple(r) for r in exact_medians(points, [ZIP], [LAT, LNG], most).collect()}
    assert got == {tuple(r) for r in points.groupBy(ZIP).agg(F.median(LAT), F.median(LNG)).collect()} != set()


def test_medians_of_odd_values(spark):
    rows = [("a", x, None) for x in (1e300, -1e300, 0.1, 0.1, 0.3, None)] + [("b", 2.5, -0.0), ("b", 2.5000001, 7.0), (None, 1.0, 1.0), ("c", None, None)]
    points = spark.createDataFrame(rows, "zip string, x double, y double").repartition(4)
    got = {r[0]: (r[1], r[2]) for r in exact_medians(points, ["zip"], ["x", "y"], 1).collect()}
    assert got == {"a": (0.1, None), "b": ((2.5 + 2.5000001) / 2, 3.5)}


def test_location_revenue_counts_every_fact_row(spark, folder, warehouse):
    items = jobs.customer_location_revenue(spark, folder).agg(F.sum("items")).first()[0]
    assert items == warehouse.star["fact_order_item"].count()



def test_reports_read_written_tables(spark, folder):
    assert "raw_" not in " ".join(jobs.monthly_revenue(spark, folder).inputFiles())
    assert not [f for f in jobs.status_distribution(spark, folder).inputFiles() if "order_items" in f]


@pytest.fixture(scope="module")
def split_tables(spark, data_dir, tmp_path_factory):
    """The landing tables of the smallest folder, each as a folder of several files."""
    target = tmp_path_factory.mktemp("landing")
    for spec in DATASETS.values():
        table = spark.read.parquet(f"{data_dir}/sf0.001/{spec.landing_table}.parquet")
        table.repartition(3).write.parquet(f"{target}/{spec.landing_table}.parquet")
    return str(target)


@pytest.mark.parametrize("job", [jobs.stream_order_latest_state, jobs.stream_quality_monitor, jobs.stream_landing_lag])
def test_streams_read_files_and_folders_alike(spark, data_dir, split_tables, job):
    whole = sorted(map(repr, job(spark, f"{data_dir}/sf0.001").collect()))
    assert sorted(map(repr, job(spark, split_tables).collect())) == whole != []


def test_archive_copies_every_file_of_a_folder_table(spark, split_tables):
    keys = [r["key"] for r in jobs.raw_archive(spark, split_tables).collect()]
    assert len([k for k in keys if "raw_orders.parquet/part-" in k]) == 3
    assert len({k.split("/")[2] for k in keys}) == len(DATASETS)


def test_published_run_can_be_read(spark, data_dir, tmp_path):
    run = jobs._processed_run(spark, f"{data_dir}/sf0.001")
    publish_run(spark, run, str(tmp_path / "processed"))
    published = read_processed(spark, str(tmp_path / "processed"))
    assert published["orders"].count() == read_processed(spark, run)["orders"].count() > 0


def test_durations_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        rows = spark.createDataFrame([("2022-03-27 02:30:00", "2022-03-27 14:30:00"), ("2022-10-31 00:00:00.5", "2022-10-29 00:00:00")], "a string, b string")
        days = rows.select(days_between(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in days] == [0.5, -2 - 0.5 / 86400]


def test_seller_rule_without_sellers_has_no_row(spark, data_dir, tmp_path):
    for name, spec in DATASETS.items():
        if name != "sellers":
            (tmp_path / f"{spec.landing_table}.parquet").symlink_to(f"{data_dir}/sf0.001/{spec.landing_table}.parquet")
    assert jobs.dq_seller_integrity(spark, str(tmp_path)).collect() == []


def test_raw_points_are_parsed_once_for_curation_and_the_points_set_aside(spark, folder):
    run = process_bundle(read_landing(spark, folder))
    for table in (run.prepared["geolocation"], run.dropped_points):
        assert table.inputFiles() and not [file for file in table.inputFiles() if "raw_geolocation" in file]


def test_rows_are_not_shuffled_to_find_few_repeated_keys(spark, folder, capsys):
    validated = process_bundle(read_landing(spark, folder)).validated
    validated.flagged["customers"].explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
