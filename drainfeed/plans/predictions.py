"""Jobs that predict missing pipe attributes and inspection refusal risk.

Each job writes its predictions, plus evaluation metrics under `reports/model_quality` that compare the model
with a constant baseline on the held-out TEST split.
"""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drainfeed.operators import models
from drainfeed.operators.codes import CodeLookup
from drainfeed.operators.delivery import get_latest_replies
from drainfeed.sources.runs import Run, open_run
from drainfeed.sources.tables import Source

MODEL_QUALITY = "reports/model_quality"

logger = logging.getLogger(__name__)


def _is_held_out_pipe() -> Column:
    return F.col("pipeoi") % 5 == 0


def _report_quality(
    run: Run,
    predictions: DataFrame,
    metric_name: str,
    model_score: Column,
    baseline_score: Column,
) -> None:
    metrics = predictions.filter("data_split = 'TEST'").agg(
        F.lit(metric_name).alias("metric"),
        F.count("*").alias("test_rows"),
        model_score.cast("double").alias("model"),
        baseline_score.cast("double").alias("baseline"),
    )
    logger.info("%s: %s", run.job, run.record(MODEL_QUALITY, metrics).first().asDict())


def _aggregate_training_split(predictions: DataFrame, agg_expr: Column) -> Column:
    return F.lit(predictions.filter("data_split = 'TRAIN'").agg(agg_expr).first()[0])


def predict_pipe_material(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Predict a material code for every pipe from its age, size and area."""
    with open_run(spark, source, output_dir, "predict_pipe_material") as run:
        code_lookup = CodeLookup(run.tables["code_maps"], smallest_only=True)
        pipes = code_lookup.add(
            run.tables["drain_pipes"], "MATERIAL", "material", "known_code"
        )
        scored_pipes = models.predict_material(
            pipes.withColumn(
                "data_split", models.data_split("known_code", _is_held_out_pipe())
            )
        )
        columns = ("pipeoi", "known_code", "data_split", "predicted_code", "confidence")
        predictions = run.record(
            "reports/pipe_materials", scored_pipes.select(*columns)
        )
        prediction_cols = F.col("predicted_code"), _aggregate_training_split(
            predictions, F.mode("known_code", deterministic=True)
        )
        accuracies = [
            F.avg((prediction == F.col("known_code")).cast("int"))
            for prediction in prediction_cols
        ]
        _report_quality(run, predictions, "accuracy", *accuracies)
        return predictions


def predict_year_constructed(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate the construction year of every pipe from its material, size and area."""
    with open_run(spark, source, output_dir, "predict_year_constructed") as run:
        year = F.col("yearconst")
        scored_pipes = models.predict_year(
            run.tables["drain_pipes"]
            .withColumn(
                "known_year",
                F.when(year.between(models.FIRST_YEAR, models.LAST_YEAR), year),
            )
            .withColumn(
                "data_split", models.data_split("known_year", _is_held_out_pipe())
            )
        )
        columns = ("pipeoi", "known_year", "data_split", "predicted_year")
        predictions = run.record("reports/pipe_years", scored_pipes.select(*columns))
        prediction_cols = F.col("predicted_year"), _aggregate_training_split(
            predictions, F.median("known_year")
        )
        errors = [
            F.avg(F.abs(prediction - F.col("known_year")))
            for prediction in prediction_cols
        ]
        _report_quality(run, predictions, "mean_absolute_error", *errors)
        return predictions


def predict_inspection_refusal(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    test_from: str = "2025-07-01",
) -> DataFrame:
    """Score the refusal risk of every feed row, so that high-risk rows can be corrected before they are sent.

    Rows created on or after the `test_from` date are held out.
    """
    with open_run(spark, source, output_dir, "predict_inspection_refusal") as run:
        labeled_replies = run.tables["service_replies"].filter("success IS NOT NULL")
        latest_replies = get_latest_replies(
            labeled_replies, "INSPECTION", "sid", "inspectionid"
        )
        is_held_out = F.to_date("createdate_dttm") >= F.lit(test_from).cast("date")
        scored_inspections = models.predict_refusal(
            run.tables["inspection_feed"]
            .join(
                latest_replies.selectExpr("inspectionid", "NOT success AS refused"),
                "inspectionid",
                "left",
            )
            .withColumn("data_split", models.data_split("refused", is_held_out))
        )
        columns = ("inspectionid", "refused", "data_split", "refusal_risk")
        predictions = run.record(
            "reports/refusal_risks", scored_inspections.select(*columns)
        )
        test_rows = predictions.filter(
            "data_split = 'TEST' AND refusal_risk IS NOT NULL"
        )
        test_rows = test_rows.selectExpr(
            "refusal_risk AS rawPrediction", "double(refused) AS label"
        )
        roc_auc = (
            None
            if test_rows.isEmpty()
            else BinaryClassificationEvaluator().evaluate(test_rows)
        )
        _report_quality(run, predictions, "area_under_roc", F.lit(roc_auc), F.lit(0.5))
        return predictions
