"""Category translation: attach English category names to products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_translations(translation: DataFrame) -> DataFrame:
    """Translation rows usable as a lookup: name neither null nor '', and not repeated.

    Every copy of a repeated name is unusable, so the lookup can never
    multiply products.  One aggregation per name; no join.
    """
    name = F.col("product_category_name")
    return (
        translation.groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("_copies"), F.max("product_category_name_english").alias("_english"))
        .where(name.isNotNull() & (name != "") & (F.col("_copies") == 1))
        .select(F.col("product_category_name").alias("_lookup_name"), F.col("_english"))
    )


def translate_categories(products: DataFrame, translation: DataFrame | None) -> DataFrame:
    """Adds product_category_name_english from the usable translation rows.

    Names match exactly (case and accents matter) after normalisation; no
    match or a null category gives null.  Without a translation table the
    column is null.  An existing English column is replaced.  The number of
    product rows never changes.
    """
    base = products.drop("product_category_name_english")
    if translation is None:
        return base.withColumn("product_category_name_english", F.lit(None).cast("string"))
    lookup = usable_translations(translation)
    joined = base.join(lookup, base["product_category_name"] == lookup["_lookup_name"], "left")
    return joined.withColumnRenamed("_english", "product_category_name_english").drop("_lookup_name")
