"""2D dominance counting: count the points below and left of each corner without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tableferry.operators.lookup import Lookup
from tableferry.runtime import union_all
from tableferry.storage.folders import create_scratch_dir

COORDINATE_BITS = 60
# Upper bound on all point coordinates.
UNBOUNDED = (1 << COORDINATE_BITS - 1) - 1


def count_dominated_points(
    points: DataFrame, corners: DataFrame, bucket_bits: int
) -> DataFrame:
    """Add a ``points`` column counting the points whose ``x`` and ``y`` are at most the corner's.

    Coordinates are integers from 0 to ``UNBOUNDED``. The points are scanned once and pre-aggregated
    into grid cells that never straddle a corner coordinate. The bucket width ``2 ** bucket_bits``
    caps the cell width; choose it so that each bucket contains few corners.

    One integer is less than another if, after a common bit prefix, it has a 0 where the other has
    a 1. Partitioning by these prefixes of ``x`` therefore groups each cell with each corner to its
    right exactly once, and a running sum ordered by ``y`` gives the counts.
    """
    cells = _explode_bit_prefixes(
        _snap_to_grid(points, corners, bucket_bits), "x", bit=0
    )
    weights = cells.groupBy("level", "prefix", "y").agg(F.sum("count").alias("weight"))
    running_sum = "sum(weight) OVER (PARTITION BY level, prefix ORDER BY y) AS below"
    return (
        union_all([weights, _explode_bit_prefixes(corners, "x + 1", bit=1)])
        .selectExpr("*", running_sum)
        .filter("weight IS NULL")
        .groupBy(corners.columns)
        .agg(expr("nvl(sum(below), 0) AS points"))
    )


def _snap_to_grid(points: DataFrame, corners: DataFrame, bucket_bits: int) -> DataFrame:
    """Round coordinates up to the next corner coordinate or bucket end, and count per cell."""
    bucket_mask = f"{(1 << bucket_bits) - 1}L"
    boundaries = Lookup.store(
        corners.selectExpr("explode(array(x, y)) AS mark")
        .groupBy(expr(f"mark | {bucket_mask} AS span_end"))
        .agg(expr("collect_set(mark) AS marks")),
        create_scratch_dir(points.sparkSession, "marks"),
    )
    for axis in ("x", "y"):
        bucketed = points.withColumn("span_end", expr(f"{axis} | {bucket_mask}"))
        snapped = expr(
            f"nvl(array_min(filter(marks, mark -> mark >= {axis})), span_end)"
        )
        joined = boundaries.join(bucketed, ["span_end"], "left", skewed=False)
        points = joined.withColumn(axis, snapped).select("x", "y")
    return points.groupBy("x", "y").count()


def _explode_bit_prefixes(df: DataFrame, value_sql: str, bit: int) -> DataFrame:
    return (
        df.selectExpr("*", f"explode(sequence(0, {COORDINATE_BITS - 1})) AS level")
        .filter(f"getbit({value_sql}, level) = {bit}")
        .selectExpr("*", f"shiftright({value_sql}, level + 1) AS prefix")
    )
