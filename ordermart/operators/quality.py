"""Row-level quality rules, the rejection cascade and the quality report.

Every rule is a non-null boolean flag column on the rows of its dataset, so
one pass over a flagged table yields the split into valid and quarantined
rows, the failing count of every rule and the report.  Rules that compare a
row with other rows are set-based:

* duplicates: the keys that occur more than once come from a partially
  aggregated group-by;
* referential integrity: a child's key must be among the keys of the
  *valid* parent rows, so rejection flows from customers to orders and on to
  items, payments and reviews, and from products and sellers to items.

Both first find the keys that break the rule from the keys alone.  These are
few, so the rows can look theirs up without being shuffled.

Validity can be settled per delivery batch: with `batch_col` every rule
compares rows of the same batch only, and a parent key also counts as valid
for a child when a valid parent row of an earlier batch, or the table of
keys already held, carries it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import packed_id, unpacked_id
from ordermart.lazy import LazyMap
from ordermart.operators.joins import exceptions, flag_matches
from ordermart.operators.merge import latest_per_key
from ordermart.specs import DATASETS

MISSING_IDS = "missing_ids"
DUPLICATES = "duplicates"
INVALID_DATES = "invalid_dates"
NEGATIVE_AMOUNTS = "negative_amounts"
INVALID_REVIEW_SCORES = "invalid_review_scores"
INVALID_COORDINATES = "invalid_coordinates"
REFERENTIAL = "referential_integrity_violations"
SELLER_INTEGRITY = "seller_integrity_violations"

FLAG_PREFIX = "_dq_"

#: Set per batch only: true for rows whose key some other row has too, in whatever batch.
RECURS = "_key_recurs"


def flag_name(rule: str) -> str:
    return FLAG_PREFIX + rule


def missing_ids(columns: Sequence[str]) -> Column:
    """True when any key field is null or ''."""
    checks = [F.col(c).isNull() | (F.col(c).cast("string") == "") for c in columns]
    return F.coalesce(reduce(lambda a, b: a | b, checks), F.lit(True))


def negative_or_missing(columns: Sequence[str]) -> Column:
    """True when any amount is null or below 0; zero passes."""
    checks = [F.coalesce(F.col(c) < 0, F.lit(True)) for c in columns]
    return reduce(lambda a, b: a | b, checks)


def score_out_of_range(column: str, low: int = 1, high: int = 5) -> Column:
    """True when the score is null or outside low..high inclusive."""
    return F.coalesce(~F.col(column).between(low, high), F.lit(True))


def _repeated(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The values of the columns that more than one row has; null equals null."""
    texts = {name for name, kind in df.dtypes if kind == "string"}
    counted = df.select(*[packed_id(c).alias(c) if c in texts else c for c in columns]).groupBy(*columns).count()
    repeated = counted.where(F.col("count") > 1).select(*[unpacked_id(c).alias(c) if c in texts else c for c in columns])
    return exceptions(repeated, "repeated-keys")


def _with_duplicates(df: DataFrame, key: Sequence[str], batch: Sequence[str]) -> DataFrame:
    """Flags every row whose (batch, key) occurs more than once; null equals null.

    With a batch, RECURS is added as well: most keys occur once in all batches,
    and only the rows of the others need to be compared within and between them.
    """
    pairs = [(c, c) for c in key]
    if not batch:
        return flag_matches(df, _repeated(df, key), pairs, flag_name(DUPLICATES), null_safe=True)
    df = flag_matches(df, _repeated(df, key), pairs, RECURS, null_safe=True)
    within = _repeated(df.where(RECURS), [*batch, *key])
    return flag_matches(df, within, [*[(c, c) for c in batch], *pairs], flag_name(DUPLICATES), null_safe=True)


def _valid_parent_keys(
    parent: DataFrame, parent_key: str, batch_col: str | None, held: DataFrame | None
) -> DataFrame:
    """Packed keys carried by valid parent rows as _key, with the first batch each became valid in as _since."""
    named = F.col(parent_key).isNotNull() & (F.col(parent_key) != "")
    key = packed_id(parent_key).alias("_key")
    valid = parent.where(F.col("valid") & named)
    if batch_col is None:
        keys = valid.select(key)
        return keys if held is None else keys.unionByName(held.select(key))
    keys = valid.groupBy(key).agg(F.min(batch_col).alias("_since"))
    if held is not None:
        earliest = held.select(key, F.lit(None).cast(keys.schema["_since"].dataType).alias("_since"))
        keys = keys.unionByName(earliest).groupBy("_key").agg(
            F.when(F.count_if(F.col("_since").isNull()) > 0, F.lit(None)).otherwise(F.min("_since")).alias("_since")
        )
    return keys


def _flag_reference(
    child: DataFrame, fk: str, keys: DataFrame, flag: str, batch_col: str | None, source: DataFrame | None = None
) -> DataFrame:
    """Adds `flag`: true when the child's key is not carried by a valid parent (null and '' never match).

    Only keys are shuffled to find those without a parent, each once; the rows
    then look theirs up among these few.
    source: the rows of child before they were flagged, which are cheaper to read.
    """
    named = F.col(fk).isNotNull() & (F.col(fk) != "")
    rows = (child if source is None else source).where(named)
    if batch_col is None:
        wanted = rows.select(packed_id(fk).alias("_key")).distinct()
        missing = wanted.join(keys, "_key", "left_anti").select(unpacked_id("_key").alias(fk))
        return flag_matches(child, exceptions(missing, "missing-parents"), [(fk, fk)], flag).withColumn(flag, F.col(flag) | ~named)
    # A parent is missing from the batches before it became valid, or from all; one that was held before never is.
    wanted = rows.groupBy(packed_id(fk).alias("_key")).agg(F.min(batch_col).alias("_first"))
    late = F.col("_valid").isNull() | (F.col("_since") > F.col("_first"))
    missing = wanted.join(keys.withColumn("_valid", F.lit(True)), "_key", "left").where(late)
    missing = exceptions(missing.select(unpacked_id("_key").alias("_missing"), F.col("_since").alias("_missing_until")), "missing-parents")
    flagged = child.join(missing, F.col(fk) == F.col("_missing"), "left")
    absent = F.col("_missing").isNotNull() & (F.col("_missing_until").isNull() | (F.col("_missing_until") > F.col(batch_col)))
    return flagged.withColumn(flag, absent | ~named).drop("_missing", "_missing_until")


@dataclass
class ValidatedBundle:
    """Flagged datasets with their rules in report order.

    `flagged` is a LazyMap: a dataset's flagged plan (and its parents') is
    built when first read.
    """

    flagged: LazyMap[DataFrame]
    rules: dict[str, list[str]] = field(default_factory=dict)

    def flag_columns(self, name: str) -> list[str]:
        return [flag_name(r) for r in self.rules[name]]

    def verdicts(self, name: str) -> DataFrame:
        """The flagged rows with failed_rules and valid, without the flag columns."""
        return self.flagged[name].drop(RECURS, *self.flag_columns(name))

    def valid(self, name: str) -> DataFrame:
        """Rows failing no rule, with the cleaned columns only."""
        return self.verdicts(name).where(F.col("valid")).drop("valid", "failed_rules")

    def latest(self, name: str, order: Sequence[str]) -> DataFrame:
        """Of the valid rows of all batches, the last one of each key in `order`; rows whose key no other has are not shuffled."""
        valid = self.flagged[name].where("valid").drop("valid", "failed_rules", *self.flag_columns(name))
        once, again = valid.where(~F.col(RECURS)).drop(RECURS), valid.where(RECURS).drop(RECURS)
        return once.unionByName(latest_per_key(again, DATASETS[name].key, order))

    def invalid(self, name: str) -> DataFrame:
        """Rows failing at least one rule, with failed_rules in rule order."""
        return self.verdicts(name).where(~F.col("valid")).drop("valid")

    def names(self) -> list[str]:
        return [n for n in DATASETS if n in self.flagged]


def _finish(df: DataFrame, rules: list[str]) -> DataFrame:
    flags = [F.col(flag_name(r)) for r in rules]
    failed = F.array_compact(F.array(*[F.when(f, F.lit(r)) for f, r in zip(flags, rules)]))
    return df.withColumns({"failed_rules": failed, "valid": ~reduce(lambda a, b: a | b, flags)})


def validate_bundle(
    datasets: Mapping[str, DataFrame],
    batch_col: str | None = None,
    held_keys: Mapping[str, DataFrame] | None = None,
) -> ValidatedBundle:
    """Applies the quality rules to one run's cleaned datasets.

    `datasets` holds the cleaned tables, with geolocation already curated to
    one row per zip prefix.  Parents are settled before children.  The
    result keeps every input row, flagged; nothing is removed.

    batch_col: when given, rules are settled per batch (see module doc).
    held_keys: per parent dataset, the keys the operational tables already
    hold; such keys count as valid parents in every batch.
    """
    held_keys = held_keys or {}
    batch = [batch_col] if batch_col else []
    out = ValidatedBundle(LazyMap(), {})

    def base(name: str, extra: dict[str, Column]) -> DataFrame:
        spec = DATASETS[name]
        df = datasets[name].withColumn(flag_name(MISSING_IDS), missing_ids(spec.id_columns))
        df = _with_duplicates(df, spec.key, batch)
        return df.withColumns(extra) if extra else df

    def refer(df: DataFrame, name: str, key: str, parent: str, flag: str) -> DataFrame:
        keys = _valid_parent_keys(out.flagged[parent], key, batch_col, held_keys.get(parent))
        return _flag_reference(df, key, keys, flag, batch_col, datasets[name])

    def settle(name: str, rules: list[str], build) -> None:
        if name in datasets:
            out.rules[name] = rules
            out.flagged.define(name, lambda: _finish(build(), rules))

    def plain(name: str):
        return lambda: base(name, {})

    for name in ("customers", "products", "sellers", "category_translation"):
        settle(name, [MISSING_IDS, DUPLICATES], plain(name))

    def geolocation() -> DataFrame:
        coords = F.col("geolocation_lat").isNull() | F.col("geolocation_lng").isNull()
        return base("geolocation", {flag_name(INVALID_COORDINATES): coords})

    settle("geolocation", [MISSING_IDS, DUPLICATES, INVALID_COORDINATES], geolocation)

    def orders() -> DataFrame:
        df = base("orders", {flag_name(INVALID_DATES): F.col("order_purchase_timestamp").isNull()})
        return refer(df, "orders", "customer_id", "customers", flag_name(REFERENTIAL))

    settle("orders", [MISSING_IDS, DUPLICATES, INVALID_DATES, REFERENTIAL], orders)

    check_sellers = "sellers" in datasets and "seller_id" in datasets["order_items"].columns

    def items() -> DataFrame:
        df = base("order_items", {flag_name(NEGATIVE_AMOUNTS): negative_or_missing(["price", "freight_value"])})
        df = refer(df, "order_items", "order_id", "orders", "_ri_order")
        df = refer(df, "order_items", "product_id", "products", "_ri_product")
        df = df.withColumn(flag_name(REFERENTIAL), F.col("_ri_order") | F.col("_ri_product")).drop(
            "_ri_order", "_ri_product"
        )
        if check_sellers:
            df = refer(df, "order_items", "seller_id", "sellers", flag_name(SELLER_INTEGRITY))
        return df

    item_rules = [MISSING_IDS, DUPLICATES, NEGATIVE_AMOUNTS, REFERENTIAL] + ([SELLER_INTEGRITY] if check_sellers else [])
    settle("order_items", item_rules, items)

    def payments() -> DataFrame:
        df = base("payments", {flag_name(NEGATIVE_AMOUNTS): negative_or_missing(["payment_value"])})
        return refer(df, "payments", "order_id", "orders", flag_name(REFERENTIAL))

    settle("payments", [MISSING_IDS, DUPLICATES, NEGATIVE_AMOUNTS, REFERENTIAL], payments)

    def reviews() -> DataFrame:
        df = base("reviews", {flag_name(INVALID_REVIEW_SCORES): score_out_of_range("review_score")})
        return refer(df, "reviews", "order_id", "orders", flag_name(REFERENTIAL))

    settle("reviews", [MISSING_IDS, DUPLICATES, INVALID_REVIEW_SCORES, REFERENTIAL], reviews)
    return out


def verdict_rows(validated: ValidatedBundle, include_geolocation: bool = False) -> DataFrame:
    """One row per input row: dataset, source_file, source_line, valid, failed_rules."""
    frames = [
        validated.flagged[name].select(
            F.lit(name).alias("dataset"), "source_file", "source_line", "valid", "failed_rules"
        )
        for name in validated.names()
        if include_geolocation or name != "geolocation"
    ]
    return reduce(DataFrame.unionByName, frames)


def dataset_counts(
    validated: ValidatedBundle, batch_col: str | None = None, names: Sequence[str] | None = None
) -> DataFrame:
    """Per dataset (and batch): rows received, invalid rows and each rule's failing rows, in one pass each.

    names: the datasets to count, all by default.

    Wide layout: one column per rule instance, named like the rule; rules a
    dataset does not run are null.
    """
    all_rules = list(dict.fromkeys(r for n in validated.names() for r in validated.rules[n]))
    frames = []
    for name in validated.names() if names is None else names:
        df = validated.flagged[name]
        aggs = [
            F.count(F.lit(1)).alias("rows_received"),
            F.count_if(~F.col("valid")).alias("invalid_rows"),
        ] + [
            (F.count_if(F.col(flag_name(r))) if r in validated.rules[name] else F.lit(None).cast("long")).alias(r)
            for r in all_rules
        ]
        grouped = df.groupBy(batch_col) if batch_col else df.groupBy()
        frames.append(grouped.agg(*aggs).withColumn("dataset", F.lit(name)))
    return reduce(DataFrame.unionByName, frames)


def status_column(rows_received: Column, invalid_rows: Column) -> Column:
    """FAIL when nothing was received, else WARNING when any row is invalid, else PASS."""
    return (
        F.when(rows_received == 0, F.lit("FAIL"))
        .when(invalid_rows > 0, F.lit("WARNING"))
        .otherwise(F.lit("PASS"))
    )


def dataset_report(counts: DataFrame) -> DataFrame:
    """Per dataset (and batch, when counted per batch): rows_received, valid_rows, invalid_rows, status."""
    batch = [c for c in counts.columns if c == "batch_date"]
    return counts.select(
        *batch,
        "dataset",
        "rows_received",
        (F.col("rows_received") - F.col("invalid_rows")).alias("valid_rows"),
        "invalid_rows",
        status_column(F.col("rows_received"), F.col("invalid_rows")).alias("status"),
    )


def rule_metrics(validated: ValidatedBundle, counts: DataFrame) -> DataFrame:
    """One row per dataset and rule that ran: dataset, rule, failing_rows (0 when nothing fails)."""
    frames = []
    for name in validated.names():
        rules = validated.rules[name]
        stack = ", ".join(f"'{r}', `{r}`" for r in rules)
        frames.append(
            counts.where(F.col("dataset") == name).selectExpr(
                "dataset", f"stack({len(rules)}, {stack}) as (rule, failing_rows)"
            )
        )
    return reduce(DataFrame.unionByName, frames)


def overall_status(report: DataFrame) -> DataFrame:
    """One row: WARNING when any dataset has invalid rows, else PASS; never FAIL."""
    return report.agg(
        F.when(F.coalesce(F.bool_or(F.col("invalid_rows") > 0), F.lit(False)), F.lit("WARNING"))
        .otherwise(F.lit("PASS"))
        .alias("overall_status")
    )


def quarantine_reasons(validated: ValidatedBundle) -> DataFrame:
    """Rows per dataset and combination of failed rules, over the invalid rows."""
    frames = [
        validated.invalid(name)
        .groupBy(F.concat_ws(",", "failed_rules").alias("failed_rules"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("dataset"), "failed_rules", "rows")
        for name in validated.names()
    ]
    return reduce(DataFrame.unionByName, frames)


def report_document(validated: ValidatedBundle, counts: DataFrame) -> DataFrame:
    """One row, one column `report`: the quality report as a JSON document.

    The object holds overall_status and datasets, a map from dataset name to
    rows_received, valid_rows, invalid_rows, each rule count in rule order,
    then status.  It is assembled from the per-dataset counts (one small row
    per dataset), so no table data reaches the driver.
    """
    entries = []
    for name in validated.names():
        fields = [
            F.col("rows_received"),
            (F.col("rows_received") - F.col("invalid_rows")).alias("valid_rows"),
            F.col("invalid_rows"),
            *[F.col(r) for r in validated.rules[name]],
            status_column(F.col("rows_received"), F.col("invalid_rows")).alias("status"),
        ]
        entries.append(
            counts.where(F.col("dataset") == name).select(
                F.concat(F.lit('"'), F.col("dataset"), F.lit('":'), F.to_json(F.struct(*fields))).alias("_entry"),
                "invalid_rows",
            )
        )
    merged = reduce(DataFrame.unionByName, entries)
    status = F.when(F.bool_or(F.col("invalid_rows") > 0), F.lit("WARNING")).otherwise(F.lit("PASS"))
    return merged.agg(
        F.concat(
            F.lit('{"overall_status":"'),
            status,
            F.lit('","datasets":{'),
            F.array_join(F.sort_array(F.collect_list("_entry")), ","),
            F.lit("}}"),
        ).alias("report")
    )

