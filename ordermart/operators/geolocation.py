"""Geolocation curation: from many raw points per zip prefix to one row per zip.

Incomplete points are set aside first.  Each zip then gets the exact median
of its latitudes and of its longitudes, taken separately, and the first
non-null city and state in delivery order, each chosen on its own.

One zip prefix can hold a large share of all points, so nothing here gathers
the points of a large zip into one task.  Their medians are found by counting
values in ever smaller cells, first values by min_by; both combine on the map
side.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.sinks.working import written

ZIP = "geolocation_zip_code_prefix"
LAT = "geolocation_lat"
LNG = "geolocation_lng"
CITY = "geolocation_city"
STATE = "geolocation_state"
COMPLETE = (ZIP, LAT, LNG)


def _complete(points: DataFrame, columns: Sequence[str] = COMPLETE) -> tuple:
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).isNotNull()
    return condition


def drop_incomplete_points(points: DataFrame) -> DataFrame:
    """The side output: points lacking a zip prefix, latitude or longitude, copies included."""
    return points.where(~_complete(points))


def complete_points(points: DataFrame) -> DataFrame:
    """The points that take part in curation: zip prefix, latitude and longitude all present."""
    return points.where(_complete(points))


def exact_medians(points: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str], most: int = 1_000_000) -> DataFrame:
    """Exact median of each value column per group: the middle value, or the mean of the two middle values.

    Null values and groups are left out.  Groups of up to `most` rows are sorted, each
    by one task.  The larger ones, of which there can only be few, are counted in cells
    instead (see _counted_medians), so that no task gathers one of them.
    """
    points = points.where(_complete(points, group_cols) & F.coalesce(*value_cols).isNotNull())
    sizes = points.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    large = written(sizes.where(F.col("_n") > most).select(*group_cols), "large-groups")
    if large.isEmpty():
        return _sorted_medians(points, group_cols, value_cols)
    large, by = F.broadcast(large), list(group_cols)
    return _sorted_medians(points.join(large, by, "left_anti"), by, value_cols).unionByName(
        _counted_medians(points.join(large, by, "left_semi"), by, value_cols, most)
    )


def _sorted_medians(points: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """exact_medians by the rank of each value in its group; the points are shuffled once, for all columns."""
    group = Window.partitionBy(*group_cols)
    ranked = points.select(*group_cols, *value_cols)
    for c in value_cols:
        rank, n = F.row_number().over(group.orderBy(F.col(c).asc_nulls_last())), F.count(c).over(group)
        ranked = ranked.withColumn(f"_middle_{c}", rank.isin(F.floor((n + 1) / 2), F.floor(n / 2) + 1))
    return ranked.groupBy(*group_cols).agg(*[F.avg(F.when(F.col(f"_middle_{c}"), F.col(c))).alias(c) for c in value_cols])


def _counted_medians(points: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str], most: int) -> DataFrame:
    """exact_medians for groups of any size, in several passes.

    Values are rounded to a cell and counted per cell, which combines on the map
    side; the counts tell in which cell a middle value lies, at which rank.  Only the
    values of those cells are looked at again, in finer cells while any of them holds
    more than `most` values.
    """
    by = [*group_cols, "_column"]
    values = points.select(*group_cols, F.explode(F.create_map(*chain(*[(F.lit(c), F.col(c)) for c in value_cols]))).alias("_column", "_value"))
    values = values.where(F.col("_value").isNotNull())
    scale = _FIRST_SCALE
    # Two rows per group and column at most; written, so that the points are not counted again for each use.
    middles = written(_middle_cells(values.groupBy(*by, _cell(scale)).agg(F.count(F.lit(1)).alias("_n")), by), "middle-cells")
    while scale < _LAST_SCALE and (middles.agg(F.max("_n")).first()[0] or 0) > most:
        finer = _in_cells(values, middles, by, scale).groupBy(*by, "_middle", "_rank", _cell(scale * _FINER)).agg(F.count(F.lit(1)).alias("_n"))
        scale *= _FINER
        middles = written(_middle_cells(finer, by), "middle-cells")
    counted = _in_cells(values, middles, by, scale).groupBy(*by, "_middle", "_rank", F.col("_value").alias("_cell")).agg(F.count(F.lit(1)).alias("_n"))
    found = _middle_cells(counted, by).groupBy(*by).agg(F.avg("_cell").alias("_median"))
    return found.groupBy(*group_cols).agg(*[F.max(F.when(F.col("_column") == c, F.col("_median"))).alias(c) for c in value_cols])


# Cells per unit: about 100 m for coordinates at first, then a thousandth of that each time.
_FIRST_SCALE, _FINER, _LAST_SCALE = 1e3, 1e3, 1e12


def _cell(scale: float) -> Column:
    return F.rint(F.col("_value") * scale).alias("_cell")


def _middle_cells(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """The cells that hold the one or two middle values of each group, with _rank, the value's place in its cell.

    counts has _cell and _n; when it is about the cells of earlier middle
    values, it also has _middle (which of the two) and the _rank looked for.
    """
    searched = [*by, "_middle", "_rank"] if "_rank" in counts.columns else by
    upto = Window.partitionBy(*searched).orderBy("_cell")
    counts = counts.withColumn("_before", F.sum("_n").over(upto) - F.col("_n"))
    if searched == by:
        total = F.sum("_n").over(Window.partitionBy(*by))
        ranks = F.array_distinct(F.array(F.floor((total + 1) / 2), F.floor(total / 2) + 1))
        counts = counts.withColumn("_ranks", ranks).select("*", F.posexplode("_ranks").alias("_middle", "_rank")).drop("_ranks")
    inside = (F.col("_rank") > F.col("_before")) & (F.col("_rank") <= F.col("_before") + F.col("_n"))
    return counts.where(inside).select(*by, "_middle", "_cell", (F.col("_rank") - F.col("_before")).alias("_rank"), "_n")


def _in_cells(values: DataFrame, middles: DataFrame, by: Sequence[str], scale: float) -> DataFrame:
    """The values that lie in the cells of middles, with the rank that is looked for there."""
    return values.withColumn("_cell", _cell(scale)).join(middles.drop("_n"), [*by, "_cell"]).drop("_cell")


def approx_median(points: DataFrame, group_cols: Sequence[str], value_col: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median per group: a value of the group within about n / accuracy ranks of the middle.

    percentile_approx keeps a bounded sketch per group and merges partial
    sketches, so its memory does not grow with the group.
    """
    return points.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(
        F.percentile_approx(value_col, 0.5, accuracy).alias(value_col)
    )


def _first_in_delivery_order(c: str):
    order = F.struct("landed_at", "source_file", "source_line")
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order))


def first_non_null(points: DataFrame, group_cols: Sequence[str] = (ZIP,)) -> DataFrame:
    """Per group, the first non-null city and state in delivery order, each chosen on its own.

    Exact copies share their delivery position, so they cannot change the
    result.  Also returns the number of points of the group.
    """
    return points.groupBy(*group_cols).agg(
        _first_in_delivery_order(CITY).alias(CITY),
        _first_in_delivery_order(STATE).alias(STATE),
        F.count(F.lit(1)).alias("points"),
    )


def curate_geolocation(
    points: DataFrame,
    group_cols: Sequence[str] = (ZIP,),
    approximate: bool = False,
    accuracy: int = 1000,
) -> DataFrame:
    """One row per zip prefix: median latitude and longitude, first city and state, point count.

    `points` are cleaned points, read several times: pass a written copy where
    parsing them again costs more than reading it.  Incomplete ones are excluded
    here (see drop_incomplete_points for the side output).  Copies count as
    separate points.  With approximate=True the medians come from percentile_approx.
    """
    group_cols = list(group_cols)
    kept = complete_points(points)
    if approximate:
        medians = approx_median(kept, group_cols, LAT, accuracy).join(approx_median(kept, group_cols, LNG, accuracy), group_cols)
    else:
        medians = exact_medians(kept, group_cols, [LAT, LNG])
    curated = first_non_null(kept, group_cols).join(medians, group_cols, "left")
    return curated.select(*group_cols, LAT, LNG, CITY, STATE, "points")


def any_point(points: DataFrame) -> DataFrame:
    """One row per zip prefix with the coordinates of some of its points: enough to count prefixes and missing values."""
    return complete_points(points).groupBy(ZIP).agg(F.min(LAT).alias(LAT), F.min(LNG).alias(LNG))
