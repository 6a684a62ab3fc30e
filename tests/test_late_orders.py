"""Hours of orders that close batch by batch."""

import datetime as dt

from lodestar.streaming.sinks import overwrite_batch, state_before


def test_the_last_state_is_found_without_reading_the_others(spark, tmp_path):
    root = str(tmp_path / "state")
    for batch_id in (2, 9, 10, 11):
        overwrite_batch(root)(spark.range(batch_id, batch_id + 1), batch_id)
    spark.sparkContext.setJobGroup("last-state", "find the last state")
    try:
        found = state_before(spark, root, 11, "id long")
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("last-state")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [r.id for r in found.collect()] == [10]
    assert state_before(spark, root, 2, "id long").count() == state_before(spark, f"{root}-none", 5, "id long").count() == 0
