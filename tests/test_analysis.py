"""Analyses, state history and table comparison on small rows worked out by hand."""

from __future__ import annotations

import math
import threading
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.operators.analysis import shipping_lanes
from ordermart.operators.compare import compare_tables
from ordermart.operators.history import state_history
from ordermart.plans import jobs
from ordermart.plans.warehouse import build_warehouse


def test_lanes_weigh_items_and_tell_directions_apart(spark):
    fact = spark.createDataFrame(
        [("a", 1, 2, Decimal("10.00")), ("a", 1, 2, Decimal("20.01")), ("b", 2, 1, Decimal("5.00")),
         ("c", 2, 2, Decimal("1.00")), ("c", 3, 2, Decimal("9.00")), ("c", None, 2, Decimal("9.00"))],
        "order_id string, seller_location_key long, customer_location_key long, freight_value decimal(12,2)",
    )
    places = spark.createDataFrame(
        [(1, "AA", Decimal("0"), Decimal("0")), (2, None, Decimal("0"), Decimal("90")), (3, "CC", None, Decimal("1"))],
        "location_key long, state string, latitude decimal(10,7), longitude decimal(10,7)",
    )
    day = datetime(2024, 1, 1)
    orders = spark.createDataFrame(
        [("a", "delivered", day, datetime(2024, 1, 3, 12)), ("b", "shipped", day, datetime(2024, 1, 9)), ("c", "delivered", day, None)],
        "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz",
    )
    quarter = 6371 * math.pi / 2
    got = [tuple(r) for r in shipping_lanes(fact, places, orders).collect()]
    assert got == [
        ("AA", None, 2, pytest.approx(15.005), pytest.approx(quarter), 2.5),
        (None, "AA", 1, 5.0, pytest.approx(quarter), None),
        (None, None, 1, 1.0, 0.0, None),
    ]


def test_history_keeps_returning_values_and_joins_copies(spark):
    rows = [
        ("x", "new", 1, 1), ("x", "new", 1, 1), ("x", "new", 2, 1), ("x", None, 2, 2), ("x", None, 3, 1), ("x", "new", 4, 1),
        ("y", None, 1, 5), ("", "new", 1, 6), (None, "new", 1, 7),
    ]
    df = spark.createDataFrame(
        [(k, v, "f", line, datetime(2024, 1, day)) for k, v, day, line in rows],
        "k string, v string, source_file string, source_line long, landed_at timestamp_ntz",
    )
    got = {(r[0], r[1]): (r[2], r[3].day, r[4] and r[4].day) for r in state_history(df, "k").collect()}
    assert got == {("x", 1): ("new", 1, 2), ("x", 2): (None, 2, 4), ("x", 3): ("new", 4, None), ("y", 1): (None, 1, None)}


def test_comparison_counts_every_key_once(spark):
    schema = "a string, b int, v double, w string"
    old = spark.createDataFrame([("k", 1, 1.0, None), ("k", 2, 1.0, "x"), ("gone", 1, None, None), ("k", 3, None, None)], schema)
    new = spark.createDataFrame([("k", 1, 1.0, None), ("k", 2, 1.0, "X"), ("come", 1, None, None), ("k", 3, 0.0, None)], schema)
    assert tuple(compare_tables(old, new, ["a", "b"]).first()) == (1, 1, 2, 1)
    assert tuple(compare_tables(new, new, ["a", "b"]).first()) == (0, 0, 0, 4)
    assert tuple(compare_tables(old.limit(0), new, ["a", "b"]).first()) == (4, 0, 0, 0)


def test_payment_fact_has_every_payment_once(spark, data_dir):
    w = build_warehouse(spark, f"{data_dir}/sf0.001")
    fact = w.star["fact_payment"].cache()
    assert fact.count() == fact.select("order_id", "payment_sequential").distinct().count() > 0
    customers = w.operational["orders"].join(w.star["dim_customer"], "customer_id").select("order_id", "customer_key")
    assert fact.join(customers, ["order_id", "customer_key"]).count() == fact.count()
    sold = w.star["fact_order_item"].select("order_id").distinct()
    paid = w.operational["payments"].join(sold, "order_id", "left_semi").agg(F.sum("payment_value")).first()[0]
    assert fact.join(sold, "order_id", "left_semi").agg(F.sum("payment_value")).first()[0] == paid
    fact.unpersist()


def test_compared_runs_are_written_side_by_side(spark, data_dir, monkeypatch):
    both = threading.Barrier(2, timeout=30)

    def write_run(*_):
        both.wait()
        raise InterruptedError("both runs have begun")

    monkeypatch.setattr(jobs, "write_run", write_run)
    with pytest.raises(InterruptedError):
        jobs.compare_runs(spark, f"{data_dir}/sf0.001")
