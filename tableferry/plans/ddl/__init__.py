"""Generate the DDL statements that create the planned objects in a PostgreSQL target.

Tables are created first; constraints and indexes are deferred so they do not slow down the load.
Stored code is excluded because it cannot be translated by rule; see ``tableferry.plans.code``.
"""

from pyspark.sql import DataFrame

from tableferry.catalog import objects
from tableferry.runtime import map_concurrently
from tableferry.sources.dictionary import DataDictionary
from tableferry.storage.folders import create_scratch_dir
from tableferry.storage.tables import Table

_GENERATORS = ()
