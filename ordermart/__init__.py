"""ordermart: marketplace order data from raw landing feeds to a star schema, on Spark.

The package reads raw delivery feeds of customers, orders, items, products,
payments, reviews, sellers, geolocation points and category translations;
cleans and types them; applies row-level quality rules with a rejection
cascade from parents to children; writes valid rows, quarantine and a quality
report per run; merges valid rows into operational tables by primary key;
refreshes a star schema with stable surrogate keys; and answers business
questions over it.  Every step is a DataFrame transformation, so Spark plans,
partitions and shuffles the work.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
