import pytest

from coldcount.operators.lookups import BROADCAST_SETTING


@pytest.fixture
def tiny_broadcasts(settings):
    """Lower the broadcast thresholds so joins and lookups use their large-table code paths."""
    settings({BROADCAST_SETTING: "400", "spark.sql.autoBroadcastJoinThreshold": "-1"})
