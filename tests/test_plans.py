"""Physical plans stay on the JVM: no Python evaluation nodes and no cartesian or nested-loop joins."""

import contextlib
import io

import pytest

from tests.conftest import tables_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark):
    from crashcast.plans import reports
    text = plan_text(reports.label_counts(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<Severity:int>" in text
    text = plan_text(reports.weather_vocabulary_gaps(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "ReadSchema: struct<Weather_Condition:string>" in text


@pytest.mark.parametrize("name", ["oversampled_minority", "rebalanced_union", "exact_sample",
                                  "split_first_then_rebalance", "stand_in_binned_auc"])
def test_sampling_and_binned_plans_have_no_python_or_cross_join(spark, name):
    from crashcast.plans import reports, sampling_reports
    fn = getattr(sampling_reports, name, None) or getattr(reports, name)
    df = fn(spark, tables_dir("sf0.001"), n=500) if name == "exact_sample" else fn(spark, tables_dir("sf0.001"))
    text = plan_text(df)
    assert not [f for f in FORBIDDEN if f in text], name
