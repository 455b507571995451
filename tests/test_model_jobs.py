"""Modelling jobs: repeatable forests, restarts from a written sample, and laws of the reports."""

import pytest
from pyspark.sql import functions as F

from crashcast.operators import cleaning
from crashcast.plans import model_reports, modelling, sampling_reports
from crashcast.sources import export_lines, tables
from tests.conftest import tables_dir

D = tables_dir("sf0.01")


def test_laws_of_model_reports(spark):
    mixed = model_reports.true_mix_metrics(spark, D).collect()
    assert len({r.tp + r.fp + r.fn + r.tn for r in mixed}) == 1 and len(mixed) == 3
    overlap = sampling_reports.leaky_split_overlap(spark, D).first()
    assert overlap.shared_ids > 0 and overlap.leaked_test_rows <= overlap.test_rows
    pairs = model_reports.test_pairs(spark, D)
    assert pairs.where(~F.col("label").isin(0.0, 1.0) | ~F.col("prediction").isin(0.0, 1.0)).count() == 0 < pairs.count()
    terms = model_reports.logistic_coefficients(spark, D).collect()
    assert sum(r.slot == -1 for r in terms) == 1 and len({r.slot for r in terms}) == len(terms)


def test_later_months_count_every_model_on_the_same_rows(spark):
    found = model_reports.later_months(spark, D).collect()
    months = {r.month for r in found}
    assert months and min(months).isoformat() >= "2023-01-01" and len(found) == 3 * len(months)
    assert all(r.tp + r.fn == r.severe and r.tp + r.fp + r.fn + r.tn == r.n for r in found)
    assert len({(r.month, r.n, r.severe) for r in found}) == len(months)


def test_only_a_split_by_row_leaks(spark):
    by = {r.split: r for r in modelling.split_leak_effect(
        tables.accidents(spark, D), tables.weather_groups(spark, D), num_trees=5, max_depth=10).collect()}
    row, record = by["by_row"], by["by_record"]
    assert row.leaked_test_rows > 0 == record.leaked_test_rows
    assert row.train_rows + row.test_rows == record.train_rows + record.test_rows
    assert all(r.tp + r.fp + r.fn + r.tn == r.test_rows for r in by.values())
    assert row.f1 > record.f1


def test_forest_importance_ranks_nine_inputs(spark):
    found = model_reports.forest_importance(spark, D).collect()
    assert [r["rank"] for r in found] == list(range(1, 10)) and abs(sum(r.importance for r in found) - 1) < 1e-9
    assert [(-r.importance, r.feature) for r in found] == sorted((-r.importance, r.feature) for r in found)


def test_new_exports_are_scored_where_inputs_are_whole(spark):
    records = export_lines.ingest(tables.export_lines(spark, D))[0]
    inputs = cleaning.feature_table(records, tables.weather_groups(spark, D), keep=("line_id",))
    whole = {r.line_id for r in inputs.where(cleaning.model_input_present(inputs)).collect()}
    found = model_reports.new_export_scores(spark, D).collect()
    assert sorted(r.line_id for r in found) == sorted(r.line_id for r in records.select("line_id").collect())
    assert {r.line_id for r in found if r.probability is not None} == whole
    assert all((r.prediction == 1) == (r.probability > 0.5) for r in found if r.line_id in whole)
