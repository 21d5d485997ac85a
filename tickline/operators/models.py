"""MLlib models: the close-price linear model and the direction forest.

The close-price model is one ``Pipeline``: ``VectorAssembler`` (rows with a
null feature are skipped, never failing the job) -> ``MinMaxScaler``
(fitted on the training rows only; no clipping, a constant column scales
to 0.5) -> ``LinearRegression`` (least squares with intercept, no
regularisation).  Saving and loading the ``PipelineModel`` keeps scaler and
regressor together, and ``transform`` works on batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.schemas import FEATURES, LABEL

RAW_VECTOR = "raw_features"
SCALED_VECTOR = "scaled_features"


def close_price_pipeline(features: Sequence[str] = FEATURES, label: str = LABEL) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol=RAW_VECTOR, handleInvalid="skip"),
            MinMaxScaler(inputCol=RAW_VECTOR, outputCol=SCALED_VECTOR),
            LinearRegression(
                featuresCol=SCALED_VECTOR, labelCol=label, predictionCol="prediction",
                regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
            ),
        ]
    )


def fit_close_model(
    train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> PipelineModel:
    """Fit scaler and regressor on the given (training) rows."""
    return close_price_pipeline(features, label).fit(train)


def predict(model: PipelineModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Adds the model's prediction (vector columns are dropped)."""
    scored = model.transform(df).drop(RAW_VECTOR, SCALED_VECTOR)
    return scored if out == "prediction" else scored.withColumnRenamed("prediction", out)


def keeping_all_rows(model: PipelineModel) -> PipelineModel:
    """The model for rows whose features are never null.  The filter that
    skips other rows would be pushed below the features' own expressions and
    compute these once more for each feature."""
    assembler, *others = model.stages
    return PipelineModel([assembler.copy().setHandleInvalid("keep"), *others])


def assemble(df: DataFrame, features: Sequence[str] = FEATURES, out: str = "features") -> DataFrame:
    """Packs the feature columns, in order, into an array<double> column;
    rows with a null feature are excluded."""
    return df.na.drop(subset=list(features)).withColumn(
        out, F.array(*[F.col(f).cast("double") for f in features])
    )


def scale_to_train(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    split_col: str = "split",
    out: str = "scaled",
) -> DataFrame:
    """Min-max scales each feature to its range over the 'train' rows
    (0.5 for a constant column, no clipping), as an array column.

    The scaler is fitted with MLlib on the training rows only (one
    aggregate) and applied to every row.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol=RAW_VECTOR, handleInvalid="skip")
    vectors = assembler.transform(df)
    scaler = MinMaxScaler(inputCol=RAW_VECTOR, outputCol=SCALED_VECTOR).fit(
        vectors.where(F.col(split_col) == "train")
    )
    return scaler.transform(vectors).withColumn(out, vector_to_array(SCALED_VECTOR)).drop(
        RAW_VECTOR, SCALED_VECTOR
    )


def coefficient_table(
    spark: SparkSession, model: PipelineModel, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Portable named weights: one row per feature and one intercept row.

    weight is the coefficient on the min-max scaled feature, min and max the
    training range, raw_weight = weight / (max - min) (0 for a constant
    column).  The intercept row's raw_weight is the intercept for raw inputs,
    so intercept.raw_weight + sum(raw_weight x feature) is the prediction.
    """
    scaler, lr = model.stages[1], model.stages[2]
    lows, highs = scaler.originalMin.toArray(), scaler.originalMax.toArray()
    weights = lr.coefficients.toArray()
    rows = []
    raw_intercept = float(lr.intercept)
    for i, name in enumerate(features):
        w, lo, hi = float(weights[i]), float(lows[i]), float(highs[i])
        if hi == lo:
            raw = 0.0
            raw_intercept += 0.5 * w
        else:
            raw = w / (hi - lo)
            raw_intercept -= w * lo / (hi - lo)
        rows.append((i, name, w, lo, hi, raw))
    rows.append((len(features), "intercept", float(lr.intercept), None, None, raw_intercept))
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("weight", T.DoubleType()),
            T.StructField("min", T.DoubleType()),
            T.StructField("max", T.DoubleType()),
            T.StructField("raw_weight", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def save_model(model: PipelineModel, path: str) -> str:
    """Saves scaler and regressor together, replacing an earlier save."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Loads a saved model; a missing or broken folder raises."""
    return PipelineModel.load(path)


def fit_direction_forest(
    labelled: DataFrame,
    features: Sequence[str] = ("time_numeric", "prev_price"),
    num_trees: int = 100,
    seed: int = 42,
    part_rows: int = 250_000,
) -> PipelineModel:
    """Random forest (default depth, bins and impurity) predicting ``label``
    from ``features``; rows with a null feature are skipped.

    The forest draws its samples per partition, so the rows are always dealt
    by ``trade_id`` into parts of about ``part_rows`` (32 parts at least) and
    sorted within each: the same rows give the same forest, however they were
    stored, and the work spreads further as they grow.
    """
    partitions = max(32, -(-labelled.count() // part_rows))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(
                inputCols=list(features), outputCol="_dir_features", handleInvalid="skip"
            ),
            RandomForestClassifier(
                featuresCol="_dir_features", labelCol="_label_d", numTrees=num_trees, seed=seed,
                predictionCol="_pred", probabilityCol="_prob", rawPredictionCol="_raw",
            ),
        ]
    )
    # Naming the two classes saves the fit a pass over all rows to count them.
    label = F.col("label").cast("double").alias("_label_d", metadata={"ml_attr": {"type": "binary"}})
    dealt = labelled.select(*dict.fromkeys(["trade_id", *features]), label).repartition(partitions, "trade_id")
    # The fit reads its rows several times; without a copy it would deal and sort them each time.
    kept = dealt.sortWithinPartitions("trade_id").persist()
    try:
        return pipeline.fit(kept)
    finally:
        kept.unpersist()


def score_direction(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds prediction (0/1) and probability_up from a fitted direction forest."""
    scored = model.transform(rows.withColumn("_label_d", F.col("label").cast("double")))
    return scored.withColumn("prediction", F.col("_pred").cast("int")).withColumn(
        "probability_up", vector_to_array("_prob")[1]
    ).drop("_dir_features", "_label_d", "_pred", "_prob", "_raw")


def direction_forest(
    labelled: DataFrame,
    features: Sequence[str] = ("time_numeric", "prev_price"),
    num_trees: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Fits the direction forest and scores the same rows."""
    return score_direction(fit_direction_forest(labelled, features, num_trees, seed), labelled)
