"""Raw to processed: clean, enrich and validate one run's datasets, then write the run folder."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrent import together
from ordermart.functions.money import sum_any_order
from ordermart.lazy import LazyMap
from ordermart.operators.cleaning import clean_bundle, delivery_days, line_total, order_totals
from ordermart.operators.geolocation import any_point, curate_geolocation, drop_incomplete_points
from ordermart.operators.joins import exceptions, null_safe_condition, null_safe_join
from ordermart.operators.quality import (
    ValidatedBundle,
    dataset_counts,
    dataset_report,
    report_document,
    validate_bundle,
)
from ordermart.operators.translation import translate_categories
from ordermart.sinks.processed import mark_complete, parquet_sink, quarantine_sink, report_json_sink
from ordermart.sinks.working import temporary_copies, written
from ordermart.sources.landing import enforce_column_contract

log = logging.getLogger(__name__)


@dataclass
class ProcessedRun:
    """The lazy plans of one run: cleaned tables, validation input and the verdicts."""

    cleaned: dict[str, DataFrame]
    prepared: dict[str, DataFrame]
    validated: ValidatedBundle

    @property
    def dropped_points(self) -> DataFrame | None:
        """The geolocation points set aside before curation."""
        return drop_incomplete_points(self.cleaned["geolocation"]) if "geolocation" in self.cleaned else None


def prepare_datasets(cleaned: Mapping[str, DataFrame], curate: Callable[[DataFrame], DataFrame]) -> LazyMap[DataFrame]:
    """The tables validation sees: geolocation curated per zip, products translated, orders enriched.

    Each table's plan is built on first use.  Order totals are no rule's
    concern and are added when the processed orders are read (see
    processed_columns).
    """
    prepared: LazyMap[DataFrame] = LazyMap({name: (lambda n=name: cleaned[n]) for name in cleaned})
    if "geolocation" in cleaned:
        prepared.define("geolocation", lambda: written(curate(cleaned["geolocation"]).drop("points"), "locations"))
    prepared.define(
        "products", lambda: translate_categories(cleaned["products"], cleaned.get("category_translation"))
    )
    prepared.define("orders", lambda: delivery_days(cleaned["orders"]))
    return prepared


def process_bundle(
    bundle: Mapping[str, DataFrame],
    batch_col: str | None = None,
    held_keys: Mapping[str, DataFrame] | None = None,
    curate: Callable[[DataFrame], DataFrame] = curate_geolocation,
) -> ProcessedRun:
    """Contract check, cleaning, enrichment and validation of a landing bundle, as lazy plans.

    The cleaned points are written once, when curation first asks for them.

    curate: how points become one row per zip prefix; jobs that only count
    rows take any_point, as they need no medians.

    Raises ContractError before any row is read when required columns are missing.
    """
    complete = enforce_column_contract(bundle)

    def clean(name: str) -> DataFrame:
        df = clean_bundle({name: complete[name]})[name]
        df = df.withColumn(batch_col, F.to_date("landed_at")) if batch_col else df
        # Medians need the points several times, and parsing them again costs more than reading a copy.
        return written(df, "points") if name == "geolocation" and curate is not any_point else df

    cleaned: LazyMap[DataFrame] = LazyMap({name: (lambda n=name: clean(n)) for name in complete})
    prepared = prepare_datasets(cleaned, curate) if batch_col is None else prepare_batches(cleaned, batch_col)
    return ProcessedRun(cleaned, prepared, validate_bundle(prepared, batch_col, held_keys))


def prepare_batches(cleaned: Mapping[str, DataFrame], batch_col: str) -> dict[str, DataFrame]:
    """prepare_datasets where every derived value is computed within one delivery batch.

    Order totals are added to the orders that are set aside (see batch_totals).
    """
    prepared = dict(cleaned)
    prepared.pop("geolocation", None)
    if "geolocation" in cleaned:
        curated = curate_geolocation(cleaned["geolocation"], [batch_col, "geolocation_zip_code_prefix"])
        prepared["geolocation"] = written(curated.drop("points"), "locations")
    products = cleaned["products"].drop("product_category_name_english")
    if "category_translation" in cleaned:
        translation = cleaned["category_translation"]
        per_batch = (
            translation.groupBy(batch_col, "product_category_name")
            .agg(F.count(F.lit(1)).alias("_copies"), F.max("product_category_name_english").alias("_english"))
            .where(F.col("product_category_name").isNotNull() & (F.col("product_category_name") != "") & (F.col("_copies") == 1))
            .select(F.col(batch_col).alias("_lookup_batch"), F.col("product_category_name").alias("_lookup_name"), "_english")
        )
        products = products.join(
            per_batch,
            (products[batch_col] == per_batch["_lookup_batch"]) & (products["product_category_name"] == per_batch["_lookup_name"]),
            "left",
        ).withColumnRenamed("_english", "product_category_name_english").drop("_lookup_batch", "_lookup_name")
    else:
        products = products.withColumn("product_category_name_english", F.lit(None).cast("string"))
    prepared["products"] = products
    prepared["orders"] = delivery_days(cleaned["orders"])
    return prepared


def batch_totals(orders: DataFrame, items: DataFrame, batch_col: str) -> DataFrame:
    """order_totals of a few orders, over the item rows that landed in the same batch as the order."""
    key = [batch_col, "order_id"]
    wanted = exceptions(orders.select(*key).distinct(), "totalled-orders")
    totals = line_total(null_safe_join(items, wanted, key, "left_semi")).groupBy(*key).agg(sum_any_order("line_total").alias("_total"))
    totals = totals.select(F.col(batch_col).alias("_total_batch"), F.col("order_id").alias("_total_order_id"), "_total")
    same = null_safe_condition(orders, totals, [(batch_col, "_total_batch"), ("order_id", "_total_order_id")])
    total = F.coalesce("_total", F.lit(0.0)).alias("order_total")
    at = orders.columns.index("delivery_days")
    return orders.join(totals, same, "left").select(*orders.columns[:at], total, *orders.columns[at:])


# Datasets that do not refer to each other are validated together, after those that they refer to.
STAGES = (("customers", "products", "sellers", "category_translation"), ("orders",), ("order_items", "payments", "reviews"))


def validate_together(validated: ValidatedBundle, names: Collection[str]) -> None:
    """Validate the named datasets now, as many at once as their references allow; names must hold their parents too."""

    def validate(stage: Collection[str]) -> None:
        together({name: partial(validated.flagged.__getitem__, name) for name in stage if name in names and name in validated.flagged})

    def in_stages() -> None:
        for stage in STAGES:
            validate(stage)

    # Nothing refers to the locations, whose curation takes long.
    together({"geolocation": partial(validate, ["geolocation"]), "others": in_stages})


def write_validated(validated: ValidatedBundle) -> None:
    """Write a working copy of every validated dataset, which all later uses read."""
    validated.flagged.transform(lambda name, df: written(df, f"validated-{name}"))
    validate_together(validated, validated.names())


def processed_columns(run: ProcessedRun, name: str) -> DataFrame:
    """The valid rows of a dataset as written to the processed layer (no delivery columns).

    Orders get their total, the sum over every received item row, before validation.
    """
    rows = run.validated.valid(name).drop("source_file", "source_line", "landed_at")
    if name != "orders":
        return rows
    columns = [*(c for c in rows.columns if c != "delivery_days"), "order_total", "delivery_days"]
    return order_totals(rows, run.cleaned["order_items"]).select(columns)


def _counts_path(run_folder: str) -> str:
    return f"{run_folder.rstrip('/')}/quality_counts.parquet"


def written_report(spark: SparkSession, run_folder: str) -> DataFrame:
    """The dataset report of a processed run folder."""
    return dataset_report(spark.read.parquet(_counts_path(run_folder)))


def raw_to_processed(spark: SparkSession, bundle: Mapping[str, DataFrame], run_folder: str) -> DataFrame:
    """One run over the whole input: validate and write valid tables, quarantine, side output and report.

    Quality status never stops the run; a missing required column stops it
    before anything is written.  Every validated table is written once and read
    by the metrics, both sides of the split and the reference checks of its
    children, so a lost executor costs no part of the cascade.  The completion
    marker is written last.  Returns one row per dataset with the values of
    the dataset report.
    """
    run = process_bundle(bundle)
    validated = run.validated
    folder = run_folder.rstrip("/")
    counts_path = _counts_path(run_folder)
    with temporary_copies(spark):
        write_validated(validated)
        dataset_counts(validated).write.mode("overwrite").parquet(counts_path)
        counts = spark.read.parquet(counts_path)
        invalid = {r["dataset"]: r["invalid_rows"] for r in counts.select("dataset", "invalid_rows").collect()}

        def write_split(name: str) -> None:
            log.info("dataset %s: %s invalid rows", name, invalid[name])
            parquet_sink(processed_columns(run, name), run_folder, name)
            quarantine_sink(validated.invalid(name), run_folder, name, invalid[name])

        writes = {name: partial(write_split, name) for name in validated.names()}
        if run.dropped_points is not None:
            side = run.dropped_points.write.mode("overwrite")
            writes["dropped_points"] = partial(side.parquet, f"{folder}/side/dropped_points.parquet")
        together(writes)
        report_json_sink(spark, report_document(validated, counts), run_folder)
        mark_complete(spark, run_folder)
    return written_report(spark, run_folder)
