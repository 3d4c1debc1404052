"""Check that the models beat their baselines on the test split and handle little or no usable training data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from drainfeed.plans import predictions
from drainfeed.sources.tables import Tables
from tests.messy_tables import generate_messy_tables
from tests.support import assert_same_rows, write_source, read_output

# Maps each job to the table it scores and the valid range of its last output column.
JOBS = {
    predictions.predict_pipe_material: ("drain_pipes", 0, 1),
    predictions.predict_year_constructed: ("drain_pipes", 1850, 2025),
    predictions.predict_inspection_refusal: ("inspection_feed", 0, 1),
}

UNLABELLED_TABLES = {
    "drain_pipes": [{"pipeoi": 1}],
    "inspection_feed": [{"inspectionid": "a"}],
}
SINGLE_LABEL_TABLES = {
    "drain_pipes": [
        {"pipeoi": 1, "material": "PVC", "yearconst": 1990},
        {"pipeoi": 2, "usneighbour": "New"},
    ],
    "code_maps": [
        {"map_name": "MATERIAL", "source_value": "PVC", "target_code": "PVC"}
    ],
    "inspection_feed": [
        {"inspectionid": "a"},
        {"inspectionid": "b", "street": "Elm Road"},
    ],
    "service_replies": [
        {"reply_id": 1, "endpoint": "INSPECTION", "sid": "a", "success": True}
    ],
}


def outcome(spark, job, data_dir, output):
    """Run the job and return its train split, test split and reported (model, baseline) metrics."""
    pdf = job(spark, str(data_dir / "sf0.01"), output).toPandas()
    metrics = read_output(spark, output, predictions.MODEL_QUALITY).first()
    return (
        pdf[pdf.data_split == "TRAIN"],
        pdf[pdf.data_split == "TEST"],
        (metrics.model, metrics.baseline),
    )


def test_material_accuracy_beats_baseline(spark, data_dir, output):
    train, test, reported_metrics = outcome(
        spark, predictions.predict_pipe_material, data_dir, output
    )
    model_accuracy, baseline_accuracy = (
        (test.known_code == pred).mean()
        for pred in (test.predicted_code, train.known_code.mode()[0])
    )
    assert model_accuracy >= baseline_accuracy + 0.2
    assert reported_metrics == pytest.approx((model_accuracy, baseline_accuracy))


def test_year_mae_beats_baseline(spark, data_dir, output):
    train, test, reported_metrics = outcome(
        spark, predictions.predict_year_constructed, data_dir, output
    )
    preds = test.predicted_year, train.known_year.median()
    model_mae, baseline_mae = ((test.known_year - pred).abs().mean() for pred in preds)
    assert model_mae <= 0.7 * baseline_mae
    assert reported_metrics == pytest.approx((model_mae, baseline_mae))


def test_refusal_auc_beats_baseline(spark, data_dir, output):
    _, test, reported_metrics = outcome(
        spark, predictions.predict_inspection_refusal, data_dir, output
    )
    refused_scores, accepted_scores = (
        test.refusal_risk[test.refused == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(refused_scores[:, None] - accepted_scores).mean() + 1) / 2
    assert auc >= 0.7
    assert reported_metrics == pytest.approx((auc, 0.5), abs=0.01)


def test_held_out_years_do_not_leak_into_model(spark, small_source):
    pipes_df = Tables(spark, small_source)["drain_pipes"]
    altered_df = pipes_df.withColumn(
        "yearconst", F.expr("if(pipeoi % 5 = 0, 1851, yearconst)")
    )
    results = [
        predictions.predict_year_constructed(spark, {"drain_pipes": df})
        for df in (pipes_df, altered_df)
    ]
    assert_same_rows(
        *[result_df.select("pipeoi", "predicted_year") for result_df in results]
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize(
    "tables",
    [SINGLE_LABEL_TABLES, generate_messy_tables(seed=2)],
    ids=["one example", "messy"],
)
def test_every_row_gets_a_prediction_in_range(spark, tmp_path, job, tables):
    table, min_value, max_value = JOBS[job]
    rows = job(spark, write_source(tmp_path, **tables)).collect()
    assert len(rows) == len(tables[table])
    assert all(
        min_value <= row[-1] <= max_value
        and (row.data_split == "SCORE") == (row[1] is None)
        for row in rows
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_prediction_is_null_without_training_data(spark, tmp_path, job):
    (row,) = job(spark, write_source(tmp_path, **UNLABELLED_TABLES)).collect()
    assert (row.data_split, row[-1]) == ("SCORE", None)
