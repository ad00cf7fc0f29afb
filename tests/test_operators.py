"""Operators without a SQL statement, checked against brute-force versions on rows built here."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from ordermart.operators.geolocation import curate_geolocation, exact_medians, first_non_null
from ordermart.operators.keys import assign_surrogate_keys
from ordermart.operators.merge import latest_per_key, upsert_by_key


def _as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_upsert_inserts_overwrites_with_nulls_and_keeps_the_rest(spark):
    target = spark.createDataFrame([(1, "a", 10.0), (2, "b", 20.0), (3, "c", None)], "k int, name string, v double")
    batch = spark.createDataFrame([(2, None, 21.0), (4, "d", 40.0)], "k int, name string, v double")
    merged = upsert_by_key(target, batch, ["k"])
    got = _as_dict(merged, "k")
    assert got == {
        1: {"k": 1, "name": "a", "v": 10.0},
        2: {"k": 2, "name": None, "v": 21.0},
        3: {"k": 3, "name": "c", "v": None},
        4: {"k": 4, "name": "d", "v": 40.0},
    }
    again = upsert_by_key(merged, batch, ["k"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    empty = upsert_by_key(target, batch.limit(0), ["k"])
    assert sorted(map(tuple, empty.collect())) == sorted(map(tuple, target.collect()))


def test_latest_per_key_takes_the_last_delivered_row(spark):
    day1, day2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        ("o1", "created", day1, "f1.csv", 1),
        ("o1", "shipped", day1, "f1.csv", 7),
        ("o1", None, day2, "f2.csv", 1),
        ("o2", "created", day2, "f2.csv", 2),
        ("o2", "created", day2, "f2.csv", 2),
    ]
    df = spark.createDataFrame(rows, "order_id string, status string, landed_at timestamp, source_file string, source_line int")
    got = {r["order_id"]: r["status"] for r in latest_per_key(df, ["order_id"]).collect()}
    assert got == {"o1": None, "o2": "created"}


def test_surrogate_keys_are_unique_and_kept_across_loads(spark):
    first = spark.createDataFrame([(f"c{i:03d}",) for i in range(0, 200, 3)], "natural string")
    keyed = assign_surrogate_keys(first, None, "natural", "sk")
    one = {r["natural"]: r["sk"] for r in keyed.collect()}
    assert sorted(one.values()) == list(range(1, len(one) + 1))
    assert [one[k] for k in sorted(one)] == sorted(one.values())

    second = spark.createDataFrame([(f"c{i:03d}",) for i in range(0, 200, 2)], "natural string")
    two = {r["natural"]: r["sk"] for r in assign_surrogate_keys(second, keyed, "natural", "sk").collect()}
    for k, v in two.items():
        if k in one:
            assert v == one[k]
        else:
            assert v > max(one.values())
    assert len(set(two.values())) == len(two)


def test_exact_median_with_a_hot_group_spread_over_partitions(spark):
    # One zip holds most points, so its values cross many range partitions.
    rows = [(1, float(v % 997) / 7.0) for v in range(5001)]
    rows += [(2, 5.0), (2, 1.0), (3, 2.0), (3, None), (4, None), (5, 3.0), (5, 3.0), (5, 9.0), (5, 1.0)]
    df = spark.createDataFrame(rows, "zip int, v double")
    got = {r["zip"]: r["v"] for r in exact_medians(df, ["zip"], ["v"], most=16).collect()}
    expected = defaultdict(list)
    for z, v in rows:
        if v is not None:
            expected[z].append(v)
    want = {z: statistics.median(vs) for z, vs in expected.items()}
    assert set(got) == set(want)
    for z in want:
        assert abs(got[z] - want[z]) < 1e-12


def test_groups_of_moderate_size_are_shuffled_once_for_all_medians(spark, capsys):
    df = spark.createDataFrame([(v % 3, float(v), -float(v)) for v in range(30)], "zip int, x double, y double")
    medians = exact_medians(df, ["zip"], ["x", "y"])
    assert {tuple(r) for r in medians.collect()} == {(0, 13.5, -13.5), (1, 14.5, -14.5), (2, 15.5, -15.5)}
    capsys.readouterr()
    exact_medians(df, ["zip"], ["x", "y"]).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_first_non_null_chooses_city_and_state_on_their_own(spark):
    day = dt.datetime(2024, 3, 1)
    rows = [
        (10, None, "SP", day, "a.csv", 1),
        (10, "santos", None, day, "a.csv", 2),
        (10, "campinas", "RJ", day, "a.csv", 3),
        (20, None, None, day, "a.csv", 4),
        (30, "rio", "RJ", dt.datetime(2024, 3, 2), "b.csv", 1),
        (30, "niteroi", "RJ", day, "z.csv", 9),
    ]
    df = spark.createDataFrame(
        rows,
        "geolocation_zip_code_prefix int, geolocation_city string, geolocation_state string, "
        "landed_at timestamp, source_file string, source_line int",
    )
    got = {r[0]: (r[1], r[2], r[3]) for r in first_non_null(df).collect()}
    assert got == {10: ("santos", "SP", 3), 20: (None, None, 1), 30: ("niteroi", "RJ", 2)}


def test_curate_geolocation_matches_brute_force(spark):
    day = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(300):
        zip_code = 1000 if i % 3 else 1000 + i % 7
        lat = None if i % 41 == 0 else -23.0 - (i % 13) / 100.0
        rows.append((zip_code, lat, -46.0 - (i % 11) / 10.0, f"city{i % 5}", "SP", day, "g.csv", i))
    rows.append((None, -1.0, -1.0, "nowhere", "XX", day, "g.csv", 999))
    df = spark.createDataFrame(
        rows,
        "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, geolocation_city string, "
        "geolocation_state string, landed_at timestamp, source_file string, source_line int",
    )
    got = {r[0]: r for r in curate_geolocation(df).collect()}
    complete = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None]
    by_zip = defaultdict(list)
    for r in complete:
        by_zip[r[0]].append(r)
    assert set(got) == set(by_zip)
    for z, pts in by_zip.items():
        assert abs(got[z]["geolocation_lat"] - statistics.median(p[1] for p in pts)) < 1e-12
        assert abs(got[z]["geolocation_lng"] - statistics.median(p[2] for p in pts)) < 1e-12
        first = min(pts, key=lambda p: p[7])
        assert got[z]["geolocation_city"] == first[3]
        assert got[z]["points"] == len(pts)


def test_approximate_distinct_count_is_within_five_percent(spark):
    df = spark.range(0, 20000).select((F.col("id") % 3).alias("state"), (F.col("id") % 9000).alias("person"))
    from ordermart.operators.reports import approx_distinct_buyers_by_state

    est = approx_distinct_buyers_by_state(
        df.select(F.col("state").cast("string").alias("customer_state"), F.col("person").cast("string").alias("customer_unique_id"))
    )
    exact = {str(s): len({p for p in range(20000) if p % 3 == s and True} and {p % 9000 for p in range(20000) if p % 3 == s}) for s in range(3)}
    for r in est.collect():
        assert abs(r["buyers_estimate"] - exact[r["customer_state"]]) <= 0.05 * exact[r["customer_state"]]
