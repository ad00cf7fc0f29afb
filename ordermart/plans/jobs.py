"""Entry points: every job as a function of (spark, landing_root) returning a DataFrame.

landing_root is the folder holding the landing tables raw_<dataset>.parquet.
Jobs that keep state or write run folders do so under the session's shared
folder (spark.checkpoint.dir), in a new folder per call.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrent import together
from ordermart.functions import coerce_integer, coerce_numeric, coerce_timestamp, normalize_text
from ordermart.operators import analysis, cleaning, geolocation, quality, reports
from ordermart.operators.audit import constraint_gate as audit_constraints
from ordermart.operators.audit import reconcile_revenue as reconcile
from ordermart.operators.cleaning import ORDER_TIMESTAMPS, without_landing_time
from ordermart.operators.compare import compare_tables
from ordermart.operators.conform import conform_table
from ordermart.operators.history import state_history
from ordermart.operators.merge import latest_per_key
from ordermart.operators.merge import upsert_by_key as merge_by_key
from ordermart.operators.star import DIMENSIONS, refresh_dimension
from ordermart.operators.translation import translate_categories as translate
from ordermart.plans import warehouse as wh
from ordermart.plans.processing import process_bundle, validate_together
from ordermart.plans.processing import raw_to_processed as write_run
from ordermart.session import new_folder
from ordermart.sinks.processed import table_path
from ordermart.sinks.working import written
from ordermart.sources.landing import bundle_row_counts, read_landing
from ordermart.sources.landing import column_contract as contract_gaps
from ordermart.sources.processed import processed_scan as scan_processed
from ordermart.sources.processed import read_processed
from ordermart.specs import DATASETS


def _raw(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{DATASETS[dataset].landing_table}.parquet")


def _cleaned(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return cleaning.CLEANERS[dataset](_raw(spark, root, dataset))


# Column functions shown on one table each.


def normalize_text_job(spark: SparkSession, root: str) -> DataFrame:
    """raw_customers with every payload field normalised."""
    cols = DATASETS["customers"].columns
    return _raw(spark, root, "customers").select(
        "source_file", "source_line", *[normalize_text(c).alias(c) for c in cols]
    )


def coerce_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    """raw_order_items price and freight parsed as doubles."""
    return _raw(spark, root, "order_items").select(
        "source_file", "source_line", coerce_numeric("price").alias("price"), coerce_numeric("freight_value").alias("freight_value")
    )


def coerce_integer_job(spark: SparkSession, root: str) -> DataFrame:
    """raw_payments sequence and instalments parsed as 64-bit integers."""
    return _raw(spark, root, "payments").select(
        "source_file",
        "source_line",
        coerce_integer("payment_sequential").alias("payment_sequential"),
        coerce_integer("payment_installments").alias("payment_installments"),
    )


def coerce_timestamp_job(spark: SparkSession, root: str) -> DataFrame:
    """raw_orders timestamps parsed as wall-clock timestamps."""
    return _raw(spark, root, "orders").select(
        "source_file", "source_line", *[coerce_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS]
    )


# Cleaning.


def _clean_job(dataset: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return without_landing_time(_cleaned(spark, root, dataset))

    job.__name__ = f"clean_{dataset}_job"
    job.__doc__ = f"Cleaned and typed {dataset}, one row per raw row."
    return job


clean_customers = _clean_job("customers")
clean_orders = _clean_job("orders")
clean_order_items = _clean_job("order_items")
clean_payments = _clean_job("payments")
clean_reviews = _clean_job("reviews")
clean_products = _clean_job("products")
clean_sellers = _clean_job("sellers")
clean_geolocation = _clean_job("geolocation")
clean_translation = _clean_job("category_translation")


def translate_categories(spark: SparkSession, root: str) -> DataFrame:
    """Products with the English category from the usable translation rows."""
    products = translate(_cleaned(spark, root, "products"), _cleaned(spark, root, "category_translation"))
    return products.select("source_file", "source_line", "product_id", "product_category_name", "product_category_name_english")


def line_total(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each raw order line."""
    return cleaning.line_total(_cleaned(spark, root, "order_items")).select(
        "source_file", "source_line", "order_id", "order_item_id", "line_total"
    )


def delivery_days(spark: SparkSession, root: str) -> DataFrame:
    """Fractional days from purchase to delivery for every raw order row."""
    return cleaning.delivery_days(_cleaned(spark, root, "orders")).select(
        "source_file", "source_line", "order_id", "delivery_days"
    )


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each raw order row with the sum of all its received line totals."""
    return cleaning.order_totals(_cleaned(spark, root, "orders"), _cleaned(spark, root, "order_items")).select(
        "source_file", "source_line", "order_id", "order_total"
    )


# Geolocation.


def drop_incomplete_points(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned points set aside for lacking a zip prefix, latitude or longitude."""
    return without_landing_time(geolocation.drop_incomplete_points(_cleaned(spark, root, "geolocation")))


def curate_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """One row per zip prefix with exact median coordinates and first city and state.

    The points set aside are written beside it, under curated/<run>/dropped_points.parquet.
    """
    points = written(_cleaned(spark, root, "geolocation"), "points")
    geolocation.drop_incomplete_points(points).write.parquet(f"{new_folder(spark, 'curated')}/dropped_points.parquet")
    return geolocation.curate_geolocation(points).drop("points")


def approx_curate_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """curate_geolocation with sketch-based medians, plus the point count per zip."""
    return geolocation.curate_geolocation(_cleaned(spark, root, "geolocation"), approximate=True)


def first_non_null(spark: SparkSession, root: str) -> DataFrame:
    """Per zip prefix, the first non-null city and state in delivery order."""
    points = geolocation.complete_points(_cleaned(spark, root, "geolocation"))
    return geolocation.first_non_null(points).select(
        F.col(geolocation.ZIP).alias("zip_code_prefix"),
        F.col(geolocation.CITY).alias("city"),
        F.col(geolocation.STATE).alias("state"),
    )


# Validation.


def _validated(spark: SparkSession, root: str) -> quality.ValidatedBundle:
    return process_bundle(read_landing(spark, root)).validated


def validate_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Verdict and failed rules of every input row (geolocation excepted)."""
    return quality.verdict_rows(_validated(spark, root))


def _counts(spark: SparkSession, root: str) -> tuple[quality.ValidatedBundle, DataFrame]:
    validated = process_bundle(read_landing(spark, root), curate=geolocation.any_point).validated
    return validated, quality.dataset_counts(validated)


def _row_local_count(spark: SparkSession, root: str, output: str, rules: dict[str, Column]) -> DataFrame:
    """Failing rows per dataset for rules that look at one cleaned row at a time."""
    counts = [
        _cleaned(spark, root, name).agg(F.count_if(rule).alias(output)).select(F.lit(name).alias("dataset"), output)
        for name, rule in rules.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _rule_count(spark: SparkSession, root: str, rule: str, output: str, datasets=None) -> DataFrame:
    validated = process_bundle(read_landing(spark, root), curate=geolocation.any_point).validated
    present = [n for n in (datasets or validated.names()) if n in validated.names() and rule in validated.rules[n]]
    if not present:
        return spark.createDataFrame([], f"dataset string, {output} long")
    return quality.dataset_counts(validated, names=present).select("dataset", F.col(rule).alias(output))


def dq_missing_ids(spark: SparkSession, root: str) -> DataFrame:
    """Rows per dataset whose key fields include a null or ''."""
    return _rule_count(spark, root, quality.MISSING_IDS, "missing_ids")


def dq_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Rows per dataset whose key occurs more than once."""
    return _rule_count(spark, root, quality.DUPLICATES, "duplicates")


def dq_negative_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Item and payment rows with a negative or missing amount."""
    rules = {
        "order_items": quality.negative_or_missing(["price", "freight_value"]),
        "payments": quality.negative_or_missing(["payment_value"]),
    }
    return _row_local_count(spark, root, "negative_amounts", rules)


def dq_referential_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose parent key is not among the valid parents."""
    return _rule_count(spark, root, quality.REFERENTIAL, "referential_integrity_violations")


def _single(spark: SparkSession, root: str, dataset: str, rule: str) -> DataFrame:
    return _rule_count(spark, root, rule, rule, [dataset]).select(rule)


def dq_invalid_dates(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose purchase timestamp is missing or unparseable."""
    rules = {"orders": F.col("order_purchase_timestamp").isNull()}
    return _row_local_count(spark, root, quality.INVALID_DATES, rules).drop("dataset")


def dq_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose score is missing or outside 1 to 5."""
    rules = {"reviews": quality.score_out_of_range("review_score")}
    return _row_local_count(spark, root, quality.INVALID_REVIEW_SCORES, rules).drop("dataset")


def dq_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Curated zip prefixes whose latitude or longitude is missing."""
    return _single(spark, root, "geolocation", quality.INVALID_COORDINATES)


def dq_seller_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Item rows whose seller is missing, unknown or rejected (only when sellers are supplied)."""
    return _single(spark, root, "order_items", quality.SELLER_INTEGRITY)


def dq_split(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined order_items rows with the rules they failed."""
    return without_landing_time(_validated(spark, root).invalid("order_items"))


def dq_rule_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Failing rows per dataset and rule."""
    validated, counts = _counts(spark, root)
    return quality.rule_metrics(validated, counts)


def dq_dataset_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows received, valid and invalid, and status per dataset."""
    return quality.dataset_report(_counts(spark, root)[1])


def dq_overall_status(spark: SparkSession, root: str) -> DataFrame:
    """WARNING when any row is invalid, else PASS."""
    return quality.overall_status(quality.dataset_report(_counts(spark, root)[1]))


def quarantine_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Invalid rows per dataset and combination of failed rules."""
    return quality.quarantine_reasons(_validated(spark, root))


def orphan_children(spark: SparkSession, root: str) -> DataFrame:
    """Referential rejections split into missing and rejected parents."""
    validated = _validated(spark, root)
    links = [
        ("orders", "customer_id", "customers", "customer_id"),
        ("order_items", "order_id", "orders", "order_id"),
        ("payments", "order_id", "orders", "order_id"),
        ("reviews", "order_id", "orders", "order_id"),
    ]
    frames = []
    for child, fk, parent, pk in links:
        parents = (
            validated.flagged[parent]
            .where(F.col(pk).isNotNull() & (F.col(pk) != ""))
            .groupBy(F.col(pk).alias("_pk"))
            .agg(F.bool_or("valid").alias("_any_valid"))
        )
        rows = validated.flagged[child].select(F.col(fk).alias("_fk"))
        joined = rows.join(parents, rows["_fk"] == parents["_pk"], "left")
        frames.append(
            joined.agg(
                F.count_if(F.col("_pk").isNull()).alias("missing_parent"),
                F.count_if(F.col("_pk").isNotNull() & ~F.col("_any_valid")).alias("rejected_parent"),
            ).select(F.lit(child).alias("dataset"), "missing_parent", "rejected_parent")
        )
    return reduce(DataFrame.unionByName, frames)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Valid curated geolocation conformed to the operational locations table."""
    return conform_table("locations", _validated(spark, root).valid("geolocation"))


# Warehouse built from one run over the whole input.


def _warehouse(spark: SparkSession, root: str) -> wh.Warehouse:
    return wh.build_warehouse(spark, root)


def _star_table(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return _warehouse(spark, root).star[name]

    job.__name__ = f"{name}_job"
    job.__doc__ = f"The {name} table of the star built from one run over the whole input."
    return job


dim_customer = _star_table("dim_customer")
dim_product = _star_table("dim_product")
dim_seller = _star_table("dim_seller")
dim_location = _star_table("dim_location")
dim_date = _star_table("dim_date")
fact_order_item = _star_table("fact_order_item")
fact_payment = _star_table("fact_payment")


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return reports.monthly_revenue(w.operational["orders"], w.star["sale_lines"])


def approx_monthly_orders(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return reports.approx_monthly_orders(w.operational["orders"], w.star["sale_lines"])


def daily_average_ticket(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return reports.daily_average_ticket(w.operational["orders"], w.star["sale_lines"], w.star["dim_date"])


def payments_vs_revenue(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return reports.payments_vs_revenue(w.star["sale_lines"], w.operational["payments"])


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return reports.category_revenue(w.star["sale_lines"], w.star["dim_product"])


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_distribution(_warehouse(spark, root).operational["orders"])


def average_delivery_time(spark: SparkSession, root: str) -> DataFrame:
    return reports.average_delivery_time(_warehouse(spark, root).operational["orders"])


def review_score_by_state(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return reports.review_score_by_state(w.operational["reviews"], w.operational["orders"], w.star["dim_customer"])


def late_delivery_by_state(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return reports.late_delivery_by_state(w.operational["orders"], w.star["dim_customer"])


def review_score_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return reports.review_score_by_delivery(w.operational["reviews"], w.operational["orders"])


def seller_revenue(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return reports.seller_revenue(w.star["fact_order_item"], w.star["dim_seller"])


def payment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_type_mix(_warehouse(spark, root).operational["payments"])


def repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return reports.repeat_buyers(w.operational["orders"], w.star["dim_customer"])


def approx_distinct_buyers_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_buyers_by_state(_warehouse(spark, root).star["dim_customer"])


def customer_location_revenue(spark: SparkSession, root: str) -> DataFrame:
    w = _warehouse(spark, root)
    return reports.customer_location_revenue(w.star["fact_order_item"], w.star["dim_location"])


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Buyers by month of first purchase, and how many came back in each later month."""
    w = _warehouse(spark, root)
    return analysis.customer_cohorts(w.operational["orders"], w.operational["customers"], w.star["sale_lines"])


def payments_vs_revenue_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Item revenue against amount paid, per payment type."""
    w = _warehouse(spark, root)
    return analysis.payments_vs_revenue_by_type(w.star["sale_lines"], w.operational["payments"])


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share orders, with their lift."""
    return analysis.products_bought_together(written(_warehouse(spark, root).star["sale_lines"].select("order_id", "product_id"), "bought"))


def shipping_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Freight, distance and delivery time between the seller's and the customer's state."""
    w = _warehouse(spark, root)
    return analysis.shipping_lanes(w.star["fact_order_item"], w.star["dim_location"], w.operational["orders"])


def reconcile_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Item count and revenue of the operational items against the fact."""
    w = _warehouse(spark, root)
    return reconcile(w.operational["order_items"], w.star["fact_order_item"])


def constraint_gate(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations of the operational state merged from one run over the whole input."""
    w = _warehouse(spark, root)
    validate_together(w.run.validated, w.run.validated.names())
    incoming = {name: w.run.validated.valid(name) for name in w.run.validated.names()}
    return audit_constraints(w.operational, incoming)


# Merges and keys.

CUTOFF = "2023-01-01"


def _orders_latest(spark: SparkSession, root: str, before: bool) -> DataFrame:
    orders = _cleaned(spark, root, "orders")
    landed = F.col("landed_at") < F.lit(CUTOFF).cast("timestamp_ntz")
    part = orders.where(landed if before else ~landed)
    part = part.where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    latest = latest_per_key(part, ["order_id"])
    return latest.select("order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS)


def upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Orders landed before the cutoff, merged with the orders landed from it."""
    return merge_by_key(_orders_latest(spark, root, True), _orders_latest(spark, root, False), ["order_id"])


def order_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state each order has had, with the landing times between which it held."""
    return state_history(_cleaned(spark, root, "orders"), "order_id")


#: Landing time that separates the older from the newer run in compare_runs.
COMPARED_FROM = "2023-07-01"


def compare_runs(spark: SparkSession, root: str, landed_before: str = COMPARED_FROM) -> DataFrame:
    """Processed rows added, removed, changed and unchanged between a run over what landed before a date and one over all."""
    bundle = read_landing(spark, root)
    early = {name: df.where(F.col("landed_at") < F.lit(landed_before).cast("timestamp_ntz")) for name, df in bundle.items()}
    old, new = new_folder(spark, "processed"), new_folder(spark, "processed")
    together({"old": partial(write_run, spark, early, old), "new": partial(write_run, spark, bundle, new)})
    return reduce(
        DataFrame.unionByName,
        [
            compare_tables(
                spark.read.parquet(table_path(old, name)), spark.read.parquet(table_path(new, name)), DATASETS[name].key
            ).select(F.lit(name).alias("dataset"), "*")
            for name in bundle
        ],
    )


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Customer keys after a first load (rows landed before the cutoff) and after a second load (all rows)."""
    spec = next(d for d in DIMENSIONS if d.table == "dim_customer")
    bundle = read_landing(spark, root)
    early = {
        name: df.where(F.col("landed_at") < F.lit(CUTOFF).cast("timestamp_ntz")) for name, df in bundle.items()
    }
    first_valid = conform_table("customers", process_bundle(early).validated.valid("customers"))
    first = refresh_dimension(first_valid, None, spec)
    first_path = new_folder(spark, "surrogate_keys") + "/first"
    first.write.parquet(first_path)
    first = spark.read.parquet(first_path)
    second_valid = conform_table("customers", process_bundle(bundle).validated.valid("customers"))
    second = refresh_dimension(second_valid, first, spec)
    return second.select("customer_id", F.col("customer_key").alias("second_key")).join(
        first.select("customer_id", F.col("customer_key").alias("first_key")), "customer_id", "left"
    ).select("customer_id", "first_key", "second_key")


# Ingestion and run folders.


def bundle_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every landing dataset found."""
    return bundle_row_counts(read_landing(spark, root))


def column_contract(spark: SparkSession, root: str) -> DataFrame:
    """Required columns absent from the supplied datasets (none for complete tables)."""
    return contract_gaps(spark, read_landing(spark, root))


def raw_to_processed(spark: SparkSession, root: str) -> DataFrame:
    """Write a processed run folder for the whole input; the dataset report."""
    return write_run(spark, read_landing(spark, root), new_folder(spark, "processed"))


def _processed_run(spark: SparkSession, root: str) -> str:
    run = new_folder(spark, "processed")
    write_run(spark, read_landing(spark, root), run)
    return run


def processed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the valid tables read back from a processed run."""
    return scan_processed(spark, _processed_run(spark, root))


def parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    """The valid orders as written to a processed run, read back."""
    run = _processed_run(spark, root)
    return read_processed(spark, run)["orders"]


def quarantine_sink(spark: SparkSession, root: str) -> DataFrame:
    """The rejected orders as written to a processed run's quarantine, read back."""
    from ordermart.sinks.fs import exists
    from ordermart.sinks.processed import quarantine_path

    run = _processed_run(spark, root)
    path = quarantine_path(run, "orders")
    columns = ["source_file", "source_line", *DATASETS["orders"].columns, "failed_rules"]
    if exists(spark, path):
        return spark.read.parquet(path).select(*columns)
    schema = process_bundle(read_landing(spark, root)).validated.invalid("orders").select(*columns).schema
    return spark.createDataFrame([], schema)


def report_json_sink(spark: SparkSession, root: str) -> DataFrame:
    """The quality report document as written to a processed run."""
    from ordermart.sinks.fs import read_text
    from ordermart.sinks.processed import REPORT_FILE

    run = _processed_run(spark, root)
    text = read_text(spark, f"{run}/{REPORT_FILE}")
    return spark.createDataFrame([(text,)], "report string")


def load_operational(spark: SparkSession, root: str) -> DataFrame:
    """Merge one processed run into a new, empty operational state, with the constraint gate.

    A refused load publishes nothing; the rows submitted are returned either way.
    """
    run = _processed_run(spark, root)
    operational_root = new_folder(spark, "operational")
    valid = read_processed(spark, run)
    try:
        return wh.load_operational(spark, valid, operational_root)
    except wh.LoadRefused:
        batch = wh.conformed_batch(valid)
        counts = [(t, df.count()) for t, df in batch.items()]
        return spark.createDataFrame([c for c in counts if c[1] > 0], "table_name string, rows_submitted bigint")


def refresh_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Load one processed run (without the gate) and refresh the star from it; rows per star table."""
    run = _processed_run(spark, root)
    base = new_folder(spark, "warehouse")
    wh.load_operational(spark, read_processed(spark, run), f"{base}/operational", enforce_constraints=False)
    return wh.refresh_star_schema(spark, f"{base}/operational", f"{base}/star")


def incremental_load_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """The operational orders after loading every landing day in date order into a new state."""
    from ordermart.plans.incremental import incremental_load_by_delivery as load

    return load(spark, read_landing(spark, root), new_folder(spark, "incremental"))


def quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """Load every landing day into a new state, then retry the rows that were rejected for a missing parent."""
    from ordermart.plans.incremental import incremental_load_by_delivery as load
    from ordermart.plans.replay import replay_quarantine

    state = new_folder(spark, "incremental")
    load(spark, read_landing(spark, root), state)
    return replay_quarantine(spark, state)


def run_end_to_end(spark: SparkSession, root: str, load: bool = False, publish: bool = False) -> DataFrame:
    """The whole chain: raw to processed, then on request the load into a new warehouse and the publication."""
    from ordermart.plans.end_to_end import run_end_to_end as run

    return run(
        spark, root, new_folder(spark, "processed"), new_folder(spark, "warehouse"), new_folder(spark, "publish"), load, publish
    )


def raw_archive(spark: SparkSession, root: str) -> DataFrame:
    """Copy the landing tables' files unchanged under a new archive prefix; the manifest of keys."""
    from ordermart.sinks.archive import archive_files

    target = new_folder(spark, "archive")
    name = root.rstrip("/").rsplit("/", 1)[-1]
    tables = [f"{DATASETS[dataset].landing_table}.parquet" for dataset in read_landing(spark, root)]
    return archive_files(spark, root, f"{target}/raw/{name}", prefix=f"raw/{name}", tables=tables)


def processed_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish a processed run folder (valid tables, quarantine, report) under a processed prefix."""
    from ordermart.plans.end_to_end import publish_run

    return publish_run(spark, _processed_run(spark, root), f"{new_folder(spark, 'publish')}/processed")


def stream_order_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest cleaned state of every order, kept by a restartable stream over raw_orders."""
    from ordermart.streaming.jobs import stream_order_latest_state as run

    return run(spark, root, new_folder(spark, "stream_order_latest_state"))


def stream_quality_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: rows and row-level quality failures, kept by a restartable stream."""
    from ordermart.streaming.jobs import stream_quality_monitor as run

    return run(spark, root, new_folder(spark, "stream_quality_monitor"))


def stream_landing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per landing date: late and unreadable order rows, kept by a restartable stream."""
    from ordermart.streaming.jobs import stream_landing_lag as run

    return run(spark, root, new_folder(spark, "stream_landing_lag"))
