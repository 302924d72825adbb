import pytest

from quotemill.llm import near_duplicates, neighbours, repeats
from quotemill.session import derived_session


@pytest.fixture(scope="session")
def crowded(spark):
    """Provide a session with thresholds low enough that small corpora exercise the skew-handling code paths."""
    return derived_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
            near_duplicates.TILE_SHINGLES.key: 1000,
            neighbours.BLOCK_VALUES.key: 2**15,
            repeats.HOT_ANCHOR_RUNS.key: 3,
        },
    )
