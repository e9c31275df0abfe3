import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample):
    """Return the sample corpus texts, ordered by document ID."""
    return (
        pq.read_table(f"{sample}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="session")
def no_broadcast(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
