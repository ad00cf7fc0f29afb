"""The incremental load and the replay of its quarantine, on a few deliveries made up for these tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from ordermart.plans.incremental import incremental_load_by_delivery
from ordermart.plans.replay import replay_quarantine
from ordermart.sinks.versions import committed_tables, committed_version, read_committed
from ordermart.specs import DATASETS

BOUGHT = "2021-01-01 10:00:00"

#: Landing day and payload of each record; columns that are not named are null.
DELIVERIES = {
    "customers": [(1, {"customer_id": "c1"}), (2, {"customer_id": "c2"}), (3, {"customer_id": "c4"})],
    "products": [(1, {"product_id": "p1"}), (3, {"product_id": "p2"})],
    "sellers": [(1, {"seller_id": "s1"}), (2, {"seller_id": "s2"})],
    "orders": [
        (1, {"order_id": "o1", "customer_id": "c1", "order_status": "created"}),
        (2, {"order_id": "o1", "customer_id": "c1", "order_status": "shipped"}),
        # Its customer lands a day later.
        (1, {"order_id": "o2", "customer_id": "c2", "order_status": "created"}),
        # Its customer never lands.
        (1, {"order_id": "o3", "customer_id": "c3", "order_status": "created"}),
        # Sent again when its customer has landed.
        (1, {"order_id": "o4", "customer_id": "c4", "order_status": "created"}),
        (3, {"order_id": "o4", "customer_id": "c4", "order_status": "shipped"}),
        # Rejected twice before its customer lands: only the newer row counts.
        (1, {"order_id": "o5", "customer_id": "c4", "order_status": "created"}),
        (2, {"order_id": "o5", "customer_id": "c4", "order_status": "invoiced"}),
        # Never valid, whatever lands.
        (1, {"order_id": "o6", "customer_id": "c2", "order_purchase_timestamp": "soon"}),
    ],
    "order_items": [
        (1, {"order_id": "o1", "order_item_id": "1", "product_id": "p1", "seller_id": "s1"}),
        (1, {"order_id": "o1", "order_item_id": "2", "product_id": "p1", "seller_id": "s2"}),
        (1, {"order_id": "o2", "order_item_id": "1", "product_id": "p2", "seller_id": "s1"}),
        (1, {"order_id": "o1", "order_item_id": "3", "product_id": "p1"}),
        (1, {"order_id": "o3", "order_item_id": "1", "product_id": "p1", "seller_id": "s1"}),
    ],
    "payments": [(1, {"order_id": "o2", "payment_sequential": "1", "payment_value": "5"})],
    "reviews": [(1, {"order_id": "o3", "review_id": "r1", "review_score": "5"})],
}
FILLED = {"orders": {"order_purchase_timestamp": BOUGHT}, "order_items": {"price": "9.50", "freight_value": "1"}}


@pytest.fixture(scope="module")
def bundle(spark):
    tables = {}
    for name, records in DELIVERIES.items():
        columns = DATASETS[name].columns
        rows = [
            (*[(FILLED.get(name, {}) | record).get(c) for c in columns], f"{name}-{day}.csv", line, datetime(2021, 1, day))
            for line, (day, record) in enumerate(records, 1)
        ]
        schema = ", ".join(f"{c} string" for c in columns) + ", source_file string, source_line long, landed_at timestamp_ntz"
        tables[name] = spark.createDataFrame(rows, schema)
    return tables


def statuses(orders):
    return {r["order_id"]: r["order_status"] for r in orders.collect()}


@pytest.fixture(scope="module", params=[None, 1])
def state(spark, bundle, tmp_path_factory, request):
    """The state after all days: loaded at once, or day by day with a stop after the first."""
    root = str(tmp_path_factory.mktemp("state"))
    if request.param:
        first = incremental_load_by_delivery(spark, bundle, root, batches_per_commit=1, max_commits=1)
        assert statuses(first) == {"o1": "created"}
    orders = incremental_load_by_delivery(spark, bundle, root, batches_per_commit=request.param)
    assert statuses(orders) == {"o1": "shipped", "o4": "shipped"}
    # No payment was valid after the first load, so its table was written once.
    assert committed_tables(spark, root)["payments"]["folders"] == {}
    return root


def test_replay_recovers_rows_whose_parents_landed_later(spark, bundle, state):
    quality = read_committed(spark, state)["quality"].where("dataset = 'orders'").orderBy("batch_date")
    assert [(r["rows_received"], r["invalid_rows"]) for r in quality.collect()] == [(6, 5), (2, 1), (1, 0)]

    report = {r[0]: tuple(r[1:]) for r in replay_quarantine(spark, state).collect()}
    # candidates, recovered, superseded, waiting
    assert report == {
        "orders": (5, 2, 2, 1),
        "order_items": (4, 2, 0, 2),
        "payments": (1, 1, 0, 0),
        "reviews": (1, 0, 0, 1),
    }
    tables = read_committed(spark, state)
    expected = {"o1": "shipped", "o2": "created", "o4": "shipped", "o5": "invoiced"}
    assert statuses(tables["orders"]) == expected
    items = {(r["order_id"], r["order_item_id"]) for r in tables["order_items"].collect()}
    assert items == {("o1", 1), ("o1", 2), ("o2", 1)}

    version = committed_version(spark, state)
    again = {r[0]: tuple(r[1:]) for r in replay_quarantine(spark, state).collect()}
    assert again == {
        "orders": (3, 0, 2, 1), "order_items": (2, 0, 0, 2), "payments": (0, 0, 0, 0), "reviews": (1, 0, 0, 1)
    }
    # Loading the same days once more changes nothing either.
    assert statuses(incremental_load_by_delivery(spark, bundle, state)) == expected
    assert committed_version(spark, state) == version
