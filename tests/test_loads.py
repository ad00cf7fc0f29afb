"""Repeated loads and star refreshes against loads that start over, on small tables made up for these tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ordermart.operators.audit import constraint_gate
from ordermart.operators.conform import LOAD_ORDER, OPERATIONAL_SCHEMAS
from ordermart.plans.warehouse import LoadRefused, empty_table, load_operational, refresh_star_schema
from ordermart.sinks.versions import committed_tables, committed_version, read_committed

START = datetime(2022, 1, 30)


def frame(spark, table, rows):
    """A processed table with the columns of the operational one; columns that a row does not name are null."""
    names = [name for name, _ in OPERATIONAL_SCHEMAS[table]]
    types = {"decimal": "double", "int": "long"}
    schema = ", ".join(f"{n} {next((t for k, t in types.items() if kind.startswith(k)), kind)}" for n, kind in OPERATIONAL_SCHEMAS[table])
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schema)


def delivery(draw, step):
    """Rows of one load; later loads bring new zips, customers that moved, orders in a later state and other prices."""
    customers = draw.sample(range(30), 12)
    orders = draw.sample(range(40), 15)
    return {
        "customers": [
            {"customer_id": f"c{i}", "customer_unique_id": f"u{i}", "customer_zip_code_prefix": draw.randint(1, 9), "customer_city": "x", "customer_state": "SP"}
            for i in (range(30) if step == 0 else customers)
        ],
        "sellers": [
            {"seller_id": f"s{i}", "seller_zip_code_prefix": draw.randint(1, 9), "seller_city": "x", "seller_state": "SP"}
            for i in (range(5) if step == 0 else draw.sample(range(5), 1))
        ],
        "geolocation": [
            {"zip_code_prefix": z, "latitude": float(z), "longitude": draw.random(), "city": "x", "state": "SP"}
            for z in draw.sample(range(1, 10), 3)
        ],
        "products": [{"product_id": f"p{i}", "product_weight_g": draw.random()} for i in (range(6) if step == 0 else [step % 6, 5 + step])],
        "orders": [
            {"order_id": f"o{i}", "customer_id": f"c{draw.randrange(30)}", "order_status": f"state {step}", "order_purchase_timestamp": START + timedelta(days=draw.randrange(40))}
            for i in (range(40) if step == 0 else orders)
        ],
        "order_items": [
            {"order_id": f"o{i}", "order_item_id": n, "product_id": f"p{draw.randrange(6)}", "seller_id": draw.choice(["s1", "s2", "s3", None]), "price": float(draw.randint(1, 9)), "freight_value": 1.0}
            for i in draw.sample(range(40), 8) for n in range(draw.randint(1, 3))
        ],
        "payments": [
            {"order_id": f"o{i}", "payment_sequential": 1, "payment_type": "pix", "payment_installments": 1, "payment_value": float(step)}
            for i in draw.sample(range(40), 5)
        ],
        "reviews": [{"review_id": "r1", "order_id": f"o{i}", "review_score": 3} for i in draw.sample(range(40), 3)],
    }


def tables(spark, rows):
    return {name: frame(spark, {"geolocation": "locations"}.get(name, name), part) for name, part in rows.items()}


def facts(root, spark):
    """The facts with the natural keys of their dimensions, as surrogate keys depend on the order of loads."""
    star = read_committed(spark, root)
    places = star["dim_location"].select("location_key", "zip_code_prefix")
    items = star["fact_order_item"]
    for table, key, natural in (("dim_customer", "customer_key", "customer_id"), ("dim_product", "product_key", "product_id"), ("dim_seller", "seller_key", "seller_id")):
        items = items.join(star[table].select(key, natural), key, "left").drop(key)
    for side in ("customer", "seller"):
        named = places.select(F.col("location_key").alias(f"{side}_location_key"), F.col("zip_code_prefix").alias(f"{side}_zip"))
        items = items.join(named, f"{side}_location_key", "left").drop(f"{side}_location_key")
    payments = star["fact_payment"].join(star["dim_customer"].select("customer_key", "customer_id"), "customer_key").drop("customer_key")
    return [sorted(map(repr, df.select(sorted(df.columns)).collect())) for df in (items, payments)]


def test_loads_and_refreshes_equal_starting_over(spark, tmp_path):
    draw = random.Random(8)
    root, star = f"{tmp_path}/operational", f"{tmp_path}/star"
    known = None
    for step in range(2):
        valid = tables(spark, delivery(draw, step))
        submitted = {r[0]: r[1] for r in load_operational(spark, valid, root, buckets=8).collect()}
        assert submitted["customers"] == (30 if step == 0 else 12) and len(submitted) == 8
        counts = {r[0]: r[1] for r in refresh_star_schema(spark, root, star, buckets=8).collect()}
        keys = {r["customer_id"]: r["customer_key"] for r in read_committed(spark, star)["dim_customer"].collect()}
        assert keys == (known or keys) and len(set(keys.values())) == 30 == counts["dim_customer"]
        known = keys
    refresh_star_schema(spark, root, f"{tmp_path}/whole", buckets=8)
    assert facts(star, spark) == facts(f"{tmp_path}/whole", spark)
    # Dates stay that no order has any more.
    dates = [{tuple(r) for r in read_committed(spark, root)["dim_date"].collect()} for root in (star, f"{tmp_path}/whole")]
    assert dates[0] >= dates[1]

    # The same rows once more change nothing, in the star either.
    before = committed_tables(spark, root), committed_tables(spark, star)
    load_operational(spark, valid, root, buckets=8)
    refresh_star_schema(spark, root, star, buckets=8)
    assert (committed_tables(spark, root), committed_tables(spark, star)) == before


#: One broken row for every kind of constraint.
BROKEN = {
    ("customers", "length:customer_state"): {"customers": [{"customer_id": "c1", "customer_unique_id": "u", "customer_city": "x", "customer_state": "SPX"}]},
    ("sellers", "not_null:seller_city"): {"sellers": [{"seller_id": "s9", "seller_state": "SP"}]},
    ("payments", "check:payment_value"): {"payments": [{"order_id": "o1", "payment_sequential": 7, "payment_type": "pix", "payment_installments": 1, "payment_value": -1.0}]},
    ("reviews", "foreign_key:order_id"): {"reviews": [{"review_id": "r", "order_id": "nowhere", "review_score": 1}]},
    ("products", "overflow:product_weight_g"): {"products": [{"product_id": "p1", "product_weight_g": 1e15}]},
    ("products", "primary_key"): {"products": [{"product_id": None}]},
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("loaded"))
    load_operational(spark, tables(spark, delivery(random.Random(8), 0)), root)
    return root


@pytest.mark.parametrize("broken", BROKEN, ids=lambda b: f"{b[0]}-{b[1]}")
def test_a_refused_load_leaves_the_earlier_state_readable(spark, loaded, broken):
    before = committed_version(spark, loaded), committed_tables(spark, loaded)
    with pytest.raises(LoadRefused) as refused:
        load_operational(spark, tables(spark, BROKEN[broken]), loaded)
    assert refused.value.violations == [(*broken, 1)]
    assert (committed_version(spark, loaded), committed_tables(spark, loaded)) == before
    assert read_committed(spark, loaded)["customers"].count() == 30


def test_a_state_with_violations_is_audited_whole(spark, tmp_path):
    root = str(tmp_path)
    orphan = {"reviews": [{"review_id": "r", "order_id": "o1", "review_score": 9}]}
    load_operational(spark, tables(spark, orphan), root, enforce_constraints=False)
    customer = {"customer_id": "c1", "customer_unique_id": "u", "customer_city": "x", "customer_state": "SP"}
    order = {"order_id": "o1", "customer_id": "c1", "order_status": "shipped", "order_purchase_timestamp": START}
    with pytest.raises(LoadRefused) as refused:
        load_operational(spark, tables(spark, {"customers": [customer], "orders": [order]}), root)
    assert refused.value.violations == [("reviews", "check:review_score", 1)]
    mended = {"customers": [customer], "orders": [order], "reviews": [{"review_id": "r", "order_id": "o1", "review_score": 5}]}
    load_operational(spark, tables(spark, mended), root)
    assert constraint_gate(read_committed(spark, root)).collect() == []


def test_an_empty_load_makes_all_tables(spark, tmp_path):
    assert load_operational(spark, {}, str(tmp_path / "o")).collect() == []
    assert {t: df.count() for t, df in read_committed(spark, str(tmp_path / "o")).items()} == dict.fromkeys(LOAD_ORDER, 0)
    assert read_committed(spark, str(tmp_path / "o"))["orders"].schema == empty_table(spark, "orders").schema
    rows = refresh_star_schema(spark, str(tmp_path / "o"), str(tmp_path / "s")).collect()
    assert len(rows) == 6 and {r["rows"] for r in rows} == {0}
