"""Test that cloned sessions inherit the parent config and keep their overrides isolated."""

from pyspark.sql import SparkSession

from fleetvitals.session import new_scratch_path, clone_session

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    parent = clone_session(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    child = clone_session(parent, {SHUFFLE_PARTITIONS_KEY: "3"})
    assert child.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert [
        session.conf.get(SHUFFLE_PARTITIONS_KEY) for session in (spark, parent, child)
    ] == ["8", "8", "3"]


def test_cloned_session_inherits_checkpoint_dir_set_after_startup(spark, tmp_path):
    # Mimic how getOrCreate applies options to a session that is already running.
    options = {"spark.checkpoint.dir": str(tmp_path)}
    parent = SparkSession(
        spark.sparkContext, spark._jsparkSession.newSession(), options
    )
    child = clone_session(parent, {SHUFFLE_PARTITIONS_KEY: "3"})
    assert new_scratch_path(child, "trial").startswith(f"{tmp_path}/trial_")
