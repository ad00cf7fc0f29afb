"""The quality rules that compare rows with other rows, on rows built here."""

from __future__ import annotations

import datetime as dt
import threading

import pytest

from ordermart.lazy import LazyMap
from ordermart.operators import joins
from ordermart.operators.cleaning import order_totals
from ordermart.operators.quality import ValidatedBundle, _flag_reference, _valid_parent_keys, _with_duplicates, validate_bundle
from ordermart.plans.processing import validate_together


@pytest.fixture
def no_small_tables(spark):
    """Joins as Spark plans them for tables that are too large to send whole."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("most_sent", [1000, 0])
def test_children_without_a_valid_parent_are_flagged_in_place(spark, no_small_tables, monkeypatch, capsys, most_sent):
    monkeypatch.setattr(joins, "MOST_SENT", most_sent)
    parents = spark.createDataFrame([("a", True), ("b", False), ("", True), (None, True)], "id string, valid boolean")
    child = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, ""), (6, None), (7, "c")], "n int, fk string")
    flagged = _flag_reference(child, "fk", _valid_parent_keys(parents, "id", None, None), "orphan", None)
    assert {r["n"] for r in flagged.where("orphan").collect()} == {3, 4, 5, 6, 7}
    assert flagged.count() == 7
    repeated = _with_duplicates(flagged, ["fk"], [])
    assert {r["n"] for r in repeated.where("_dq_duplicates").collect()} == {1, 2, 4, 7}
    repeated.explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == (most_sent == 0)


def test_a_parent_counts_from_the_batch_it_became_valid_in(spark):
    day = [dt.date(2024, 1, d) for d in range(1, 5)]
    parents = spark.createDataFrame([("a", True, day[2]), ("a", True, day[1]), ("b", False, day[0])], "id string, valid boolean, day date")
    held = spark.createDataFrame([("h",)], "id string")
    child = spark.createDataFrame([(1, "a", day[0]), (2, "a", day[1]), (3, "a", day[3]), (4, "b", day[3]), (5, "h", day[0]), (6, None, day[0])], "n int, fk string, day date")
    flagged = _flag_reference(child, "fk", _valid_parent_keys(parents, "id", "day", held), "orphan", "day")
    assert {r["n"]: r["orphan"] for r in flagged.collect()} == {1: True, 2: False, 3: False, 4: True, 5: False, 6: True}


def test_only_rows_whose_key_recurs_are_shuffled_to_find_the_latest(spark, no_small_tables, capsys):
    day = [dt.date(2024, 1, d) for d in range(1, 4)]
    rows = [("a", "A", day[0]), ("a", "B", day[2]), ("b", "C", day[1]), ("b", "D", day[2]), ("b", "E", day[2]), ("c", "F", day[0]), (None, "G", day[0])]
    names = spark.createDataFrame(rows, "product_category_name string, product_category_name_english string, day date")
    validated = validate_bundle({"category_translation": names, "order_items": names}, "day")
    # The two rows of b on the last day are duplicates, so the earlier one stays.
    latest = validated.latest("category_translation", ["day"])
    assert {r[0]: r[1] for r in latest.collect()} == {"a": "B", "b": "C", "c": "F"}
    assert latest.columns == names.columns
    latest.explain()
    single = capsys.readouterr().out.split("Union")[1].split("SortAggregate")[0]
    assert "Exchange hashpartitioning" not in single


def test_locations_do_not_hold_up_the_orders():
    settled = threading.Event()
    flagged = LazyMap({"geolocation": lambda: settled.wait(20), "orders": settled.set})
    validate_together(ValidatedBundle(flagged), ["geolocation", "orders"])
    assert flagged["geolocation"]


def test_orders_are_shuffled_to_their_totals_with_packed_ids(spark, no_small_tables, capsys):
    ids = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "", None, "é"]
    orders = spark.createDataFrame([(i, i, n) for n, i in enumerate(ids)], "order_id string, customer_id string, n int")
    items = spark.createDataFrame([(i, 1.0, float(n)) for n, i in enumerate(ids)], "order_id string, price double, freight_value double")
    totals = order_totals(orders, items)
    assert sorted((tuple(r) for r in totals.collect()), key=lambda r: r[2]) == [(i, i, n, n + 1.0) for n, i in enumerate(ids)]
    totals.explain()
    assert "unhex(customer_id" in capsys.readouterr().out
