"""The core jobs stay inside the JVM and never pair rows with a cartesian product."""

import pytest

from clickwide.plans import enrichment, geo, members, traffic

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    geo.area_hierarchy_flatten, enrichment.event_enrichment, members.changelog_current_state,
    members.user_dimension_batch, traffic.page_flow_transitions, traffic.conversion_funnel_daily,
    traffic.events_asof_user_profile, traffic.daily_active_users_by_province,
])
def test_no_python_or_cartesian_nodes(spark, data_dir, job):
    plan = _plan(job(spark, data_dir))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = traffic.user_daily_activity(spark, data_dir)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(username), IsNotNull(eventTime)]" in plan
    assert "ReadSchema: struct<username:string,session_id:string,eventTime:bigint>" in plan


def test_sample_does_not_depend_on_how_files_are_split(spark, data_dir):
    from clickwide.plans.traffic import stratified_event_sample
    from tests.support import normalise
    whole = normalise(stratified_event_sample(spark, data_dir, fraction=0.05).collect())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert normalise(stratified_event_sample(spark, data_dir, fraction=0.05).collect()) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert whole
