"""Test that compaction avoids a memory-intensive sort. All rows are synthetic."""

from playlake.plans import maintenance, star
from playlake.sources.parquet import Table
from tests.rows import make_event, make_log


def test_compaction_merges_files_without_sorting(spark, lake):
    time_table = Table(spark, lake, star.TIME)
    for _ in range(2):
        time_table.append(star.build_time(make_log(spark, [make_event()])))
    maintenance.compact(time_table)

    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(20)
    )
    plans = (
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    )
    (compaction_plan,) = (
        plan
        for plan in plans
        if lake in plan and "partitionOverwriteMode=dynamic" in plan
    )
    assert "Sort" not in compaction_plan
    assert (time_table.read().count(), len(time_table.read().inputFiles())) == (2, 1)
