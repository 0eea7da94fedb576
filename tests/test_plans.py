"""Plan shapes that keep the jobs cheap on large tables."""

import re
from montelake.plans import estimates


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_estimates_shuffles_trials_once_and_joins_runs_per_run(spark, sf001):
    trials, runs = estimates.load(spark, sf001, "trials", "sim_runs")
    plan = _plan(estimates.run_estimates(trials, runs))
    assert "ReadSchema: struct<trial_id:bigint,run_id:bigint,x:double,y:double>" in plan
    assert "PushedFilters: [IsNotNull(x), GreaterThanOrEqual(x,0.0), LessThan(x,1.0)" in plan
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert any(s.startswith("trial_id") for s in shuffles)
    assert "SortMergeJoin" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "partial_count" in plan
