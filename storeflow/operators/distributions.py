"""Equal-width histograms and box-plot statistics.

Histograms first compute the value range as one scalar aggregate, then bin
every value with plain column arithmetic (``lo`` and ``hi`` become
literals) and count per bin with a partial aggregate, so no row ever leaves
its task except as a per-bin count.

Box statistics need each group's quartiles before its whiskers: the
quartiles come first, the values are joined back to their group's fences, and
an aggregate takes whiskers and outlier counts.

Both read their input twice, so the (narrow) input is first stored in
the session's shared folder: the fact upstream is computed once, and a lost
executor does not replay it. Most groups are small, and their values are
sorted as an array after one shuffle. Those of large groups enter the whisker join once per
(group, value) with their count, and the largest groups are split over all
tasks. :func:`approx_box_stats` takes the quartiles from a fixed-size sketch
instead of a sort.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.operators.customers import customer_order_span, customer_value
from storeflow.operators.joins import heavy_hitters, left_join_split_hot
from storeflow.operators.kpis import order_economics
from storeflow.operators.quantiles import between_ranks, exact_percentiles
from storeflow.operators.warehouses import warehouse_scorecard
from storeflow.session import shared_dir, store

# Default bin counts of the dashboard's histograms.
LINE_MEASURE_BINS = {
    "qty": 40,
    "margin_pct": 50,
    "line_total": 50,
    "ship_share": 50,
    "discount_share": 50,
    "cogs": 50,
    "positive_revenue": 50,
}
ATTRIBUTE_BINS = {"unit_price": 50, "unit_cost": 50, "spend": 40, "rating": 6}
ROLLUP_BINS = {"orders_per_user": 20, "span_days": 40, "shipping_per_warehouse": 40}

# (group, measure) pairs the box plots use.
BOX_GROUPINGS = (
    ("sku", "margin_pct"),
    ("category", "margin_pct"),
    ("user_id", "net_line_revenue"),
    ("warehouse_name", "net_line_revenue"),
    ("warehouse_name", "ship_share"),
)

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q1", "median", "q3")
# Percentage grid around each quartile for the sketch-based quartiles.
GRID_STEP = 0.005
GRID_HALF_WIDTH = 20
WHISKER_REACH = 1.5
# Groups of up to so many values are sorted whole, in one task each.
SMALL_GROUP = 10000


def histograms(table: DataFrame, columns: dict[str, tuple[Column, int]]) -> DataFrame:
    """Equal-width histograms of several columns, told apart by ``name``, in two passes over ``table``.

    ``columns`` gives each name its values and number of bins. ``bin = min(floor((x - lo) / (hi - lo) * bins), bins - 1)``, so the
    maximum falls in the last bin; a constant column is all in bin 0. Nulls
    are left out and empty bins have no row.
    """
    values = [x.cast("double") for x, _ in columns.values()]
    ends = table.agg(*(end(x).alias(f"{end.__name__}{k}") for k, x in enumerate(values) for end in (F.min, F.max))).first()
    indexes, axes = [], []
    for k, (name, (_, bins)) in enumerate(columns.items()):
        lo, hi = (0.0 if end is None else end for end in ends[2 * k : 2 * k + 2])
        width, x = hi - lo, values[k]
        index = F.least(F.floor((x - F.lit(lo)) / F.lit(width) * F.lit(float(bins))), F.lit(bins - 1)) if width else F.lit(0)
        indexes.append(F.when(x.isNotNull(), index.cast("int")))
        axes.append(F.struct(F.lit(name).alias("name"), F.lit(lo).alias("lo"), F.lit(width).alias("width"), F.lit(float(bins)).alias("bins")))
    found = table.select(F.posexplode(F.array(*indexes)).alias("k", "bin")).where(F.col("bin").isNotNull())
    counts = found.groupBy("k", "bin").agg(F.count(F.lit(1)).alias("count")).withColumn("axis", F.get(F.array(*axes), F.col("k")))

    def edge(k: Column) -> Column:
        return F.col("axis.lo") + k * F.col("axis.width") / F.col("axis.bins")

    low = F.col("bin").cast("double")
    return counts.select("axis.name", "bin", edge(low).alias("bin_lo"), edge(low + F.lit(1.0)).alias("bin_hi"), "count")


def histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """The histogram of one column; see :func:`histograms`."""
    # The values are read twice (range, then bins); checkpointing the single
    # column to the shared folder computes the upstream plan only once.
    shared_dir(values.sparkSession)
    x = values.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull()).checkpoint(eager=True)
    return histograms(x, {column: (F.col("x"), bins)}).drop("name")


def order_revenue_histogram(f: DataFrame, bins: int = 60, economics: DataFrame | None = None) -> DataFrame:
    """Histogram of per-order revenue. ``economics`` is :func:`order_economics` of ``f`` if the caller has it."""
    return histogram(order_economics(f) if economics is None else economics, "revenue", bins)


def _line_measure(measure: str) -> Column:
    revenue = F.col("net_line_revenue")
    return F.when(revenue > 0, revenue) if measure == "positive_revenue" else F.col(measure)


def line_histograms(f: DataFrame) -> DataFrame:
    """The histograms of all per-line measures, told apart by ``name``. Reads ``f`` twice, so it should be a stored table."""
    return histograms(f, {m: (_line_measure(m), bins) for m, bins in LINE_MEASURE_BINS.items()})


def line_histogram(f: DataFrame, measure: str = "qty", bins: int | None = None) -> DataFrame:
    """Histogram of a per-line measure; ``positive_revenue`` is revenue above 0."""
    if measure not in LINE_MEASURE_BINS:
        raise ValueError(f"unknown line measure {measure!r}")
    bins = bins or LINE_MEASURE_BINS[measure]
    return histogram(f.select(_line_measure(measure).alias("v")), "v", bins)


def attribute_histogram(table: DataFrame, column: str, bins: int | None = None) -> DataFrame:
    """Histogram of a curated table's column (product price or cost, spend, rating)."""
    return histogram(table, column, bins or ATTRIBUTE_BINS.get(column, 50))


def rollup_histogram(
    f: DataFrame, metric: str = "orders_per_user", bins: int | None = None, rollup: DataFrame | None = None
) -> DataFrame:
    """Histogram of a per-group rollup: orders per buyer, date span per buyer, or
    shipping per warehouse name.

    ``rollup`` is :func:`customer_value`, :func:`customer_order_span` or :func:`warehouse_scorecard` of ``f``,
    in this order, if the caller has it.
    """
    if metric == "orders_per_user":
        values, column = customer_value(f) if rollup is None else rollup, "orders"
    elif metric == "span_days":
        values, column = customer_order_span(f) if rollup is None else rollup, "span_days"
    elif metric == "shipping_per_warehouse":
        values = (warehouse_scorecard(f) if rollup is None else rollup).where(F.col("dim") == "warehouse_name")
        column = "shipping"
    else:
        raise ValueError(f"unknown rollup metric {metric!r}")
    return histogram(values, column, bins or ROLLUP_BINS[metric])


def _exact_quartiles(values: DataFrame) -> DataFrame:
    stats = exact_percentiles(values, "group_value", "x", QUARTILES, QUARTILE_NAMES)
    return stats.withColumnRenamed("_k", "values")


def _approx_quartiles(values: DataFrame, accuracy: int) -> DataFrame:
    """Quartiles from a quantile sketch, each a value of its group near rank p(k-1).

    A sketch asked for percentage q returns the value of rank ceil(q*k)-1
    (to within k/accuracy ranks). To land on the rank nearest p*(k-1), the
    sketch is asked for a grid of percentages around each quartile, and per
    group the grid point whose rank is round(p*(k-1)) is taken, falling back
    to p itself when no grid point hits it (very large groups, where one
    rank is far inside the allowed error anyway).
    """
    offsets = range(-GRID_HALF_WIDTH, GRID_HALF_WIDTH + 1)
    grids = [[min(1.0, max(0.0, p + j * GRID_STEP)) for j in offsets] for p in QUARTILES]
    flat = [q for grid in grids for q in grid]
    stats = values.groupBy("group_value").agg(
        F.percentile_approx("x", flat, accuracy).alias("qs"), F.count(F.lit(1)).alias("values")
    )
    k = F.col("values").cast("double")
    picked = []
    for i, (p, grid) in enumerate(zip(QUARTILES, grids)):
        target = F.rint(F.lit(p) * (k - F.lit(1.0)))
        step = F.floor(((target + F.lit(1.0)) / k - F.lit(p)) / F.lit(GRID_STEP))
        j = F.least(F.greatest(step, F.lit(-GRID_HALF_WIDTH)), F.lit(GRID_HALF_WIDTH)).cast("int")
        q = F.element_at(F.array(*[F.lit(v) for v in grid]), j + F.lit(GRID_HALF_WIDTH + 1))
        hits = (F.ceil(q * k) - F.lit(1)) == target
        offset = F.when(hits, j).otherwise(F.lit(0))
        base = i * len(grid)
        picked.append(F.element_at(F.col("qs"), offset + F.lit(base + GRID_HALF_WIDTH + 1)).alias(QUARTILE_NAMES[i]))
    return stats.select("group_value", *picked, "values")


def _box_values(f: DataFrame, by: str, measure: str) -> DataFrame:
    present = f.where(F.col(by).isNotNull() & F.col(measure).isNotNull())
    return present.select(F.col(by).cast("string").alias("group_value"), F.col(measure).cast("double").alias("x"))


def _small_boxes(values: DataFrame) -> DataFrame:
    """The box statistics of groups whose values fit in an array each."""
    # Adding 0 makes -0.0 equal to 0.0.
    boxes = values.groupBy("group_value").agg(F.array_sort(F.collect_list(F.col("x") + F.lit(0.0))).alias("xs"))
    boxes = boxes.withColumn("values", F.size("xs").cast("bigint"))
    for name, p in zip(QUARTILE_NAMES, QUARTILES):
        place = F.lit(p) * (F.col("values") - F.lit(1.0))
        boxes = boxes.withColumn(name, between_ranks(place, *(F.get("xs", end(place).cast("int")) for end in (F.floor, F.ceil))))
    reach = F.lit(WHISKER_REACH) * (F.col("q3") - F.col("q1"))
    boxes = boxes.withColumns({"_lo": F.col("q1") - reach, "_hi": F.col("q3") + reach})
    return boxes.select(
        "group_value",
        *QUARTILE_NAMES,
        F.array_min(F.filter("xs", lambda x: x >= F.col("_lo"))).alias("lower_whisker"),
        F.array_max(F.filter("xs", lambda x: x <= F.col("_hi"))).alias("upper_whisker"),
        F.size(F.filter("xs", lambda x: (x < F.col("_lo")) | (x > F.col("_hi")))).cast("bigint").alias("outliers"),
        "values",
    )


def _boxes(values: DataFrame, quartiles: Callable[[DataFrame], DataFrame]) -> DataFrame:
    stats = quartiles(values)
    iqr = F.col("q3") - F.col("q1")
    fences = stats.withColumns(
        {
            "_lo_fence": F.col("q1") - F.lit(WHISKER_REACH) * iqr,
            "_hi_fence": F.col("q3") + F.lit(WHISKER_REACH) * iqr,
        }
    )
    # A group can hold a large share of all rows, and one value a large share of a group.
    counted = values.groupBy("group_value", "x").agg(F.count(F.lit(1)).alias("_n"))
    fenced = left_join_split_hot(
        counted,
        fences.select("group_value", "_lo_fence", "_hi_fence"),
        "group_value",
        heavy_hitters(counted, "group_value"),
        spread_by=["x"],
    )
    x = F.col("x")
    outside = (x < F.col("_lo_fence")) | (x > F.col("_hi_fence"))
    whiskers = fenced.groupBy("group_value").agg(
        F.min(F.when(x >= F.col("_lo_fence"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("_hi_fence"), x)).alias("upper_whisker"),
        F.sum(F.when(outside, F.col("_n")).otherwise(F.lit(0))).alias("outliers"),
    )
    return fences.join(whiskers, "group_value").select(
        "group_value",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("outliers").cast("bigint").alias("outliers"),
        F.col("values").cast("bigint").alias("values"),
    )


def box_stats(f: DataFrame, by: str = "sku", measure: str = "margin_pct", stored: bool = False) -> DataFrame:
    """Per group: exact linear quartiles, whiskers within 1.5 IQR and outlier count.

    If ``f`` is a ``stored`` table, its values are read again instead of being stored once more.
    """
    shared_dir(f.sparkSession)
    values = _box_values(f, by, measure)
    if not stored:
        values = store(values, "box-values")
    sizes = values.groupBy("group_value").agg(F.count(F.lit(1)).alias("_n"))
    large = store(sizes.where(F.col("_n") > SMALL_GROUP).select("group_value"), "large-groups")
    if large.isEmpty():
        return _small_boxes(values)
    # At most one group in SMALL_GROUP rows is large.
    small, rest = (values.join(F.broadcast(large), "group_value", how) for how in ("left_anti", "left_semi"))
    return _small_boxes(small).unionByName(_boxes(rest, _exact_quartiles))


def approx_box_stats(
    f: DataFrame, by: str = "sku", measure: str = "margin_pct", accuracy: int = 10000
) -> DataFrame:
    """As :func:`box_stats`, with quartiles from a bounded-memory quantile sketch.

    Each quartile is a value of the group at (or, for groups of more than
    about 200 values, within one rank plus ``k / accuracy`` of) the rank
    nearest ``p * (k - 1)``; whiskers and outliers follow exactly from the
    returned quartiles. Memory per group is bounded by the sketch size.
    """
    return _boxes(store(_box_values(f, by, measure), "box-values"), lambda values: _approx_quartiles(values, accuracy))
