"""Filters that separate user objects from system objects in the data dictionary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableferry.functions.sql import format_literals
from tableferry.sources.dictionary import DataDictionary

# Built-in system schemas of the source database.
SYSTEM_OWNERS = """
    ANONYMOUS APEX_030200 APEX_040000 APEX_050000 APEX_PUBLIC_USER APPQOSSYS AUDSYS
    AURORA$JIS$UTILITY$ AURORA$ORB$UNAUTHENTICATED CTXSYS DBSFWUSER DBSNMP DIP DMSYS DVF DVSYS
    EXFSYS FLOWS_30000 FLOWS_FILES GDOSYS GGSYS GSMADMIN_INTERNAL GSMCATUSER GSMUSER LBACSYS
    MDDATA MDSYS MGMT_VIEW MTSSYS OASPUBLIC ODM ODM_MTR OJVMSYS OLAPSYS ORACLE_OCM ORDDATA
    ORDPLUGINS ORDSYS OSE$HTTP$ADMIN OUTLN OWBSYS OWBSYS_AUDIT PDBADMIN PERFSTAT
    REMOTE_SCHEDULER_AGENT SI_INFORMTN_SCHEMA SPATIAL_CSW_ADMIN_USR SPATIAL_WFS_ADMIN_USR SYS
    SYS$UMF SYSBACKUP SYSDG SYSKM SYSMAN SYSRAC SYSTEM TRACESRV WEBSYS WKSYS WK_PROXY WK_TEST
    WMSYS XDB XS$NULL
""".split()

SCHEMA_KEY = ["source_id", "schema_name"]
TABLE = [*SCHEMA_KEY, "table_name"]
COLUMN_KEY = [*TABLE, "column_name"]

# Projects the ``TABLE`` key columns from a dictionary view that describes tables.
OBJECT_AS_TABLE = (
    "source_id",
    "owner_name AS schema_name",
    "object_name AS table_name",
)


def is_user_schema(owner_column: str = "owner_name") -> str:
    """Return a SQL predicate on ``owner_column`` that excludes system schemas."""
    return f"{owner_column} NOT IN ({format_literals(SYSTEM_OWNERS)})"


def get_user_owned_rows(
    dictionary: DataDictionary, view: str, condition: str = "true"
) -> DataFrame:
    """Return the user-owned rows of a dictionary view that match ``condition``."""
    return dictionary.view(view).filter(f"{is_user_schema()} AND ({condition})")


def get_permanent_tables(
    dictionary: DataDictionary, not_dropped: str = "dropped = 'NO'"
) -> DataFrame:
    """Return user tables, excluding temporary, secondary, nested and dropped tables."""
    permanent_filter = f"temp_flag = 'N' AND secondary_flag = 'N' AND nested_flag = 'NO' AND {not_dropped}"
    return get_user_owned_rows(dictionary, "tables", permanent_filter).selectExpr(
        *OBJECT_AS_TABLE
    )


def exclude_materialized_views(
    tables: DataFrame,
    dictionary: DataDictionary,
    kinds: Sequence[str] = ("mviews", "mview_logs"),
) -> DataFrame:
    """Exclude the backing tables of materialized views and their logs."""
    return tables.join(
        dictionary.view(*kinds).selectExpr(*OBJECT_AS_TABLE), TABLE, "left_anti"
    )


def filter_by_schemas(
    df: DataFrame,
    only_schemas: Sequence[str] | None,
    schema_column: str = "schema_name",
) -> DataFrame:
    """Filter to the given schemas, spelled as in the source. ``None`` selects all schemas."""
    if only_schemas is None:
        return df
    return df.filter(
        f"{schema_column} IN ({format_literals(only_schemas)})"
        if only_schemas
        else "false"
    )
