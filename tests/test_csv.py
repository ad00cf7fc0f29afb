"""Reading CSV deliveries: quoting, records with too many fields, and what stops a run."""

from __future__ import annotations

import pytest

from ordermart.plans.csv_run import csv_to_processed
from ordermart.sources.csv import MALFORMED, csv_scan
from ordermart.sources.landing import ContractError, MissingDatasetError


def test_quotes_blank_lines_and_surplus_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,note,n\n007,"one, ""two""\nthree",NA\n\n1,x,2,extra\n2,"a,b,c,d"\n3,"p,""q""",4,\n4,,5\n', encoding="utf-8"
    )
    got = [
        (r["source_line"], r["id"], r["note"], r["n"], r[MALFORMED]) for r in csv_scan(spark, str(tmp_path)).orderBy("source_line").collect()
    ]
    assert [row for row in got if row[4] is None] == [
        (1, "007", 'one, "two"\nthree', None, None), (3, "2", "a,b,c,d", None, None), (5, "4", None, "5", None),
    ]
    assert [(line, text.strip()) for line, *_, text in got if text] == [(2, "1,x,2,extra"), (4, '3,"p,""q""",4,')]


def test_missing_files_and_columns_stop_a_run(spark, tmp_path):
    headers = {
        "customers": "customer_id,customer_unique_id,customer_city,customer_state",
        "orders": "order_id,customer_id,order_status,order_purchase_timestamp",
        "order_items": "order_id,order_item_id,product_id,price",
        "products": "product_id,product_category_name",
        "payments": "order_id,payment_sequential,payment_type,payment_value",
        "reviews": "review_id,order_id,review_score",
    }
    for name, header in headers.items():
        if name == "reviews":
            with pytest.raises(MissingDatasetError):
                csv_to_processed(spark, str(tmp_path), str(tmp_path / "run"))
        (tmp_path / f"{name}.csv").write_text(header + "\n")
    with pytest.raises(ContractError):
        csv_to_processed(spark, str(tmp_path), str(tmp_path / "run"))
    assert not (tmp_path / "run").exists()


def test_records_are_not_shuffled_to_number_them(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("id\n1\n2\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for files that are large
    try:
        csv_scan(spark, str(tmp_path)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in capsys.readouterr().out
