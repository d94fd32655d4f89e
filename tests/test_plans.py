"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import datetime as dt
import re

from pricelab.operators import indicators as ind
from pricelab.plans import flows, jobs
from tests.helpers import bars_frame, d


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_windows_share_one_keyed_exchange(spark, data_root):
    plan = plan_of(ind.build_features(jobs._bars(spark, f"{data_root}/sf0.001")))
    assert "SinglePartition" not in plan
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", plan)) == 1
    assert "Window" in plan


def test_no_python_outside_fit_and_fetch(spark, data_root):
    sf = f"{data_root}/sf0.001"
    for df in (jobs._features(spark, sf), jobs.imputed_features(spark, sf),
               jobs.new_rows(spark, sf), jobs.latest_indicators(spark, sf)):
        plan = plan_of(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, node
    models = flows.model_run(jobs.imputed_features(spark, sf), materialize=False).models
    assert "FlatMapGroupsInPandas" in plan_of(models)


def test_bar_choice_aggregates_before_the_shuffle(spark, data_root):
    plan = plan_of(jobs._bars(spark, f"{data_root}/sf0.001"))
    assert "partial_max_by" in plan
    assert re.search(r"Exchange hashpartitioning\(symbol#\d+, date#\d+", plan)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "output_size" not in schema and "landed_at" not in schema


def test_body_is_parsed_once_per_row(spark, data_root):
    plan = plan_of(jobs._bars(spark, f"{data_root}/sf0.001"))
    # Other parses read parts of a body, and only where an entry is no object.
    assert plan.count("from_json(ArrayType(") == 1


def test_models_are_fitted_once_for_their_summaries(spark):
    start = d("2024-01-01")
    bars = bars_frame(spark, [("AAA", str(start + dt.timedelta(days=i)), 10.0 + i * i % 11, 5.0 + i % 3) for i in range(60)])
    for summary in (flows.next_day_summary(flows.filled_features(bars)), flows.leak_free_summary(bars)):
        assert [r.symbol for r in summary.collect()] == ["AAA"]
        assert "FlatMapGroups" not in summary._jdf.queryExecution().optimizedPlan().toString()
