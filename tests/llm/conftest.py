"""A Spark session fixture tuned for very small tables."""

import pytest


@pytest.fixture(scope="session")
def narrow(spark):
    """Return a session with few shuffle partitions, since per-task overhead dominates the runtime of small jobs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    return session
