"""Models that impute missing pipe attributes and predict refusals.

Each takes a DataFrame with a `data_split` column, fits on the TRAIN rows only, and adds a prediction to
every row; the prediction is null if there is no training data. Area cardinality grows with the network,
so areas are encoded as joined group means rather than as categories stored in the model.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainfeed.functions.assets import INSPECTION_KINDS
from drainfeed.functions.text import normalize_text
from drainfeed.operators.keyed import join_aggregate
from drainfeed.operators.payloads import DESCRIPTIVE_FIELDS
from drainfeed.sources.folders import materialize

FIRST_YEAR, LAST_YEAR = 1850, 2025

_TRAIN_FILTER = "data_split = 'TRAIN'"


def data_split(label_column: str, is_test: Column) -> Column:
    """Assign unlabeled rows to SCORE and labeled rows to TEST or TRAIN."""
    return (
        F.when(F.isnull(label_column), "SCORE").when(is_test, "TEST").otherwise("TRAIN")
    )


def _numeric_feature(column: str) -> Column:
    """Cast a column to double, replacing null and non-finite values with -1."""
    return F.when(F.abs(column) < float("inf"), F.col(column).cast("double")).otherwise(
        -1.0
    )


def _build_training_examples(
    df: DataFrame, label_column: str, features: Sequence[str]
) -> DataFrame:
    vector = array_to_vector(F.array(*features).cast("array<double>"))
    return df.filter(_TRAIN_FILTER).select(
        F.col(label_column).cast("double").alias("label"), vector.alias("features")
    )


def _linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> Column:
    """Convert a linear model to a column expression, avoiding feature vectors and per-row UDF calls."""
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients.toArray())
    ]
    return sum(terms, F.lit(model.intercept))


def _with_target_encoding(
    df: DataFrame,
    train: DataFrame,
    keys: Sequence[str],
    target: str,
    prior: Column,
    output_column: str,
) -> DataFrame:
    """Add the leave-one-out mean of `target` over training rows with the same `keys`, smoothed towards `prior`.

    A training row's own target is excluded to prevent target leakage, which would cause overfitting on small groups.
    """
    group_stats = train.groupBy(*keys).agg(
        F.sum(target).alias("group_sum"), F.count(target).alias("group_size")
    )
    own_target = F.expr(f"if({_TRAIN_FILTER}, {target}, NULL)")
    others_sum = F.zeroifnull("group_sum") - F.zeroifnull(own_target)
    others_count = F.zeroifnull("group_size") - own_target.isNotNull().cast("int")
    smoothed_mean = (others_sum + prior * 0.5) / (others_count + 0.5)
    return (
        join_aggregate(df, group_stats, keys)
        .withColumn(output_column, smoothed_mean)
        .drop("group_sum", "group_size")
    )


def predict_material(pipes: DataFrame) -> DataFrame:
    """Add `predicted_code` and `confidence` from a decision tree trained on `known_code`.

    Material depends on construction period and pipe size, which suits a tree's threshold splits. A missing
    construction year is imputed with the area mean.
    """
    pipes = pipes.withColumn("area", normalize_text("usneighbour"))
    area_years = (
        pipes.filter(_TRAIN_FILTER)
        .groupBy("area")
        .agg(F.avg("yearconst").alias("area_year"))
    )
    features = {
        "year": F.coalesce("yearconst", "area_year", F.lit(-1.0)),
        "year_is_known": F.isnotnull("yearconst").cast("double"),
        "diameter": _numeric_feature("diameter_fl"),
    }
    features_df = join_aggregate(pipes, area_years, ["area"]).withColumns(features)
    features_df = materialize(
        features_df.select("pipeoi", "known_code", "data_split", *features)
    )
    train = features_df.filter(_TRAIN_FILTER)
    if train.isEmpty():
        return features_df.selectExpr(
            "*",
            "CAST(NULL AS string) AS predicted_code",
            "CAST(NULL AS double) AS confidence",
        )
    label_indexer = StringIndexer(
        inputCol="known_code", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    tree = DecisionTreeClassifier(
        maxDepth=6, maxBins=128, minInstancesPerNode=10, seed=1
    )
    model = Pipeline(stages=[assembler, tree]).fit(label_indexer.transform(train))
    return model.transform(features_df).withColumns(
        {
            "predicted_code": F.get(
                F.lit(label_indexer.labels), F.col("prediction").cast("int")
            ),
            "confidence": F.array_max(vector_to_array(F.col("probability"))),
        }
    )


def predict_year(pipes: DataFrame) -> DataFrame:
    """Add `predicted_year` by regressing `known_year` on the mean year per material and size class, and per area."""
    pipes = pipes.withColumns(
        {
            "area": normalize_text("usneighbour"),
            "material": normalize_text("material"),
            "size_class": F.floor(F.log2(_numeric_feature("diameter_fl"))),
        }
    )
    train = pipes.filter(_TRAIN_FILTER)
    global_mean = train.agg(F.avg("known_year")).first()[0]
    if global_mean is None:
        return pipes.withColumn("predicted_year", F.lit(None).cast("double"))
    encodings = {
        "material_year": ["material"],
        "size_year": ["material", "size_class"],
        "area_year": ["area"],
    }
    features_df, prior = pipes, F.lit(global_mean)
    for name, keys in encodings.items():
        features_df = _with_target_encoding(
            features_df, train, keys, "known_year", prior, name
        )
        prior = F.col(name)
    features_df = materialize(
        features_df.select("pipeoi", "known_year", "data_split", *encodings)
    )
    features = ["size_year", "area_year"]
    model = LinearRegression(solver="normal", regParam=0.01).fit(
        _build_training_examples(features_df, "known_year", features)
    )
    clamped_year = F.greatest(
        F.lit(FIRST_YEAR), F.least(F.lit(LAST_YEAR), _linear_score(model, features))
    )
    return features_df.withColumn("predicted_year", clamped_year)


def predict_refusal(feed: DataFrame) -> DataFrame:
    """Add `refusal_risk` from a logistic regression of `refused` on missing-field indicators.

    A field counts as missing only if the row's inspection type expects it. An invalid type is inferred from
    `pip_type`. Few fields matter to the receiver, so L1 regularization keeps the model sparse.
    """
    declared_type = normalize_text("inspection_type")
    resolved_type = F.when(
        declared_type.isin(*INSPECTION_KINDS), declared_type
    ).otherwise(
        F.expr(
            "CASE pip_type WHEN 'Pipe' THEN 'PACP' WHEN 'Service Connection' THEN 'LACP' ELSE 'MACP' END"
        )
    )
    fields = sorted(
        {
            field
            for expected_fields in DESCRIPTIVE_FIELDS.values()
            for field in expected_fields
        }
    )
    missing_conditions = [
        F.col("kind").isin(
            *[
                name
                for name, expected_fields in DESCRIPTIVE_FIELDS.items()
                if field in expected_fields
            ]
        )
        & F.expr(f"coalesce(trim(CAST({field} AS string)), '') = ''")
        for field in fields
    ]
    missing_flags = [
        is_missing.cast("int").alias(field)
        for is_missing, field in zip(missing_conditions, fields)
    ]
    features_df = materialize(
        feed.withColumn("kind", resolved_type).select(
            "inspectionid", "refused", "data_split", *missing_flags
        )
    )
    train = _build_training_examples(features_df, "refused", fields)
    if train.isEmpty():
        return features_df.withColumn("refusal_risk", F.lit(None).cast("double"))
    model = LogisticRegression(
        family="binomial", regParam=0.01, elasticNetParam=1.0, maxIter=25, tol=1e-4
    ).fit(train)
    return features_df.withColumn(
        "refusal_risk", 1 / (1 + F.exp(-_linear_score(model, fields)))
    )
