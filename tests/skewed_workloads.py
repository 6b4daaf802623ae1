"""Run operators on data with a single hot key, writing Spark event logs to the given directory.

Broadcast joins and Spark's built-in skew handling are disabled, so any skew mitigation comes
from the library.
"""

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tableferry.catalog import code, grants, objects
from tableferry.operators import replay, skew, validation
from tableferry.operators.lineage import key_lineage
from tableferry.operators.lookup import Lookup
from tableferry.operators.reconciliation import diff_tables
from tableferry.plans.constraints import ForeignKey, Key
from tableferry.plans.layouts import table_layouts
from tableferry.runtime import union_all
from tableferry.sources.dictionary import EXPORT_SCHEMAS, DataDictionary
from tableferry.sources.exports import SourceTable
from tableferry.storage.folders import create_scratch_dir
from tableferry.storage.tables import Table
from tableferry.streaming import buckets
from tableferry.streaming.replica import StreamingReplica
from tableferry.workflows.partitioned import write_partitioned
from tableferry.workflows.staging import stage_catalog
from tableferry.workflows.target import Target
from tableferry.workflows.views import recreate_views
from tests.builders import dictionary, edits, entry, partitioned, table

ROWS = 120_000
STREAMED_ROWS = 2_000_000
ROWS_PER_GROUP = 100
LATE_KEYS = 2000
NAME = ("APP", "T")
OBJECT_EXPRS = ("1L AS source_id", "'APP' AS owner_name", "string(k) AS object_name")
# Nearly all changes share the same timestamp.
TIME_EXPR = (
    "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, least(id, 999)) AS _time"
)


def make_skewed_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame in which half of the rows have key 0."""
    return spark.range(0, ROWS, 1, 16).selectExpr("id", "IF(id % 2 = 0, 0, id) AS k")


def replayed(spark):
    op_expr = "substr('IUUDU', id % 5 + 1, 1) AS _op"
    log_df = make_skewed_df(spark).selectExpr(
        op_expr, TIME_EXPR, "id AS _seq", "0 AS _step", "k"
    )
    return replay.replay(spark.range(9).toDF("k"), log_df, ["k"])


def redelivered(spark):
    duplicated_df = make_skewed_df(spark).selectExpr("k AS id", "k")
    log_df = duplicated_df.selectExpr(
        "'I' AS _op", TIME_EXPR, "id AS _seq", "0 AS _step", "k"
    )
    return replay.replay(spark.range(9).toDF("k"), log_df, ["k"])


def followed(spark):
    key_update_exprs = (
        "'UPDATE' AS _op",
        TIME_EXPR,
        "id AS _seq",
        "struct(k) AS _old",
        "-1 - id AS k",
    )
    return key_lineage(
        spark.range(9).toDF("k"),
        make_skewed_df(spark).selectExpr(*key_update_exprs),
        ["k"],
    )


def duplicates(spark):
    source_table = SourceTable(*NAME, make_skewed_df(spark), ("id",))
    return validation.key_violations(
        source_table, Key("PK", NAME, ("K",), is_primary=True)
    )


def orphans(spark):
    source_table = SourceTable(*NAME, make_skewed_df(spark), ("id",))
    return validation.find_orphans(
        source_table, source_table, ForeignKey("FK", NAME, ("K",), NAME, ("K",))
    )


def reconciled(spark):
    return diff_tables(make_skewed_df(spark), make_skewed_df(spark), ["k"])


def make_skewed_dictionary(spark, view: str, *column_exprs: str) -> DataDictionary:
    base_dictionary = dictionary(
        spark, table("0"), entry("procedures", "0", object_type="PACKAGE")
    )
    skewed_df = make_skewed_df(spark).selectExpr(
        *OBJECT_EXPRS, f"'{view}' AS dict_view", *column_exprs
    )
    return DataDictionary(
        lambda name: union_all([base_dictionary.export(name), skewed_df])
    )


def packages(spark):
    line_exprs = ("'PACKAGE' AS object_type", "int(id) AS line_no", "'x' AS line_text")
    source = make_skewed_dictionary(spark, "source", *line_exprs)
    return union_all([code.package_lines(source), code.packages(source)])


def privileges(spark):
    grant_exprs = ("'SELECT' AS privilege", "'A' AS grantor", "'B' AS grantee")
    return grants.table_privs(make_skewed_dictionary(spark, "tab_privs", *grant_exprs))


def plain_join(spark):
    """Join without skew mitigation, as a baseline for the measurements."""
    return make_skewed_df(spark).join(spark.range(9).toDF("k"), "k")


def sparse_removal(spark):
    """Remove 1% of the rows with an anti join against a table treated as too large to broadcast."""
    excluded_ids = Lookup.store(
        spark.range(0, ROWS, 100), create_scratch_dir(spark, "unwanted")
    )
    return excluded_ids.join_sparse(
        make_skewed_df(spark), ["id"], "left_anti", skewed=False
    )


def partitioned_load(spark):
    """Load a table in which ten rows match no partition; they must not trigger a second scan."""
    catalog = dictionary(spark, *partitioned("T", "RANGE", ["ID"], MOST=str(ROWS - 10)))
    target = Target(create_scratch_dir(spark, "partitioned"))
    tables = target.table(*NAME), target.table(*NAME, "rejects")
    write_partitioned(
        make_skewed_df(spark), table_layouts(catalog, [NAME])[NAME], *tables
    )
    return spark.range(0)


@contextmanager
def unmeasured(spark) -> Iterator[None]:
    workload = spark.sparkContext.getLocalProperty("workload")
    spark.sparkContext.setLocalProperty("workload", "preparation")
    yield
    spark.sparkContext.setLocalProperty("workload", workload)


def make_update_log(keys_df: DataFrame) -> DataFrame:
    return keys_df.selectExpr(
        "'U' AS _op", TIME_EXPR, "id AS _seq", "0 AS _step", "id", "-id AS k"
    )


def late_keys(spark):
    """Apply late-arriving changes to keys in every bucket of a table with many small row groups."""
    buckets.ROWS_PER_GROUP = buckets.ROWS_PER_PAGE = ROWS_PER_GROUP
    replica = StreamingReplica(create_scratch_dir(spark, "streamed"), ["id"])
    with unmeasured(spark):
        replica.load(spark.range(STREAMED_ROWS).selectExpr("id", "id AS k"))
        replica.advance(datetime(2025, 1, 1))
    replica.apply(
        make_update_log(spark.range(0, STREAMED_ROWS, STREAMED_ROWS // LATE_KEYS)), None
    )
    return spark.range(0)


def staged_catalog(spark):
    """Stage the catalog, naming each export's directory so it is identifiable in logged plans."""
    base_dictionary = dictionary(spark, table("T"))

    def write_export(name: str) -> DataFrame:
        return Table(create_scratch_dir(spark, f"export-{name}")).replace(
            base_dictionary.export(name)
        )

    with unmeasured(spark):
        exports = {name: write_export(name) for name in EXPORT_SCHEMAS}
    stage_catalog(
        DataDictionary(exports.get), Target(create_scratch_dir(spark, "staged"))
    )
    return spark.range(0)
