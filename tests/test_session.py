"""Test disabling auto-broadcast joins to save driver memory without changing the caller's session."""

from tableferry.catalog import objects
from tableferry.session import without_automatic_broadcasts
from tableferry.storage.tables import Table
from tests.builders import dictionary, table

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_new_session_inherits_config_without_modifying_original(spark):
    original = spark.newSession()
    original.conf.set("spark.sql.shuffle.partitions", "3")
    original.conf.set(BROADCAST_THRESHOLD_KEY, "1234")
    session = without_automatic_broadcasts(original)
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        original.conf.get(BROADCAST_THRESHOLD_KEY),
        session.conf.get(BROADCAST_THRESHOLD_KEY),
    ) == ("1234", "-1")
