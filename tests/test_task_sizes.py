"""Tests that a job's task count scales with its input size."""

from tenura.plans.staging import run_staging
from tenura.plans.target import TARGET_COLUMNS, run_target
from tenura.sources.sizing import (
    READ_TASKS,
    SHUFFLE_TASKS,
    TASK_BYTES,
    session_for_input_size,
)


def test_large_input_increases_task_count_and_preserves_other_config(spark):
    base_session = spark.newSession()
    base_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    original_conf = base_session.conf.getAll
    assert session_for_input_size(base_session, TASK_BYTES) is base_session
    scaled_session = session_for_input_size(base_session, 5000 * TASK_BYTES)
    assert scaled_session.conf.getAll == original_conf | {
        READ_TASKS: "5000",
        SHUFFLE_TASKS: "5000",
    }
    assert base_session.conf.getAll == original_conf
