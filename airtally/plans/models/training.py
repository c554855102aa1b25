"""Helpers for Spark ML model training, persistence, inference and evaluation."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, try_divide, when

from airtally.operators.ranking import with_rank_stats
from airtally.sources.files import Folder, UniqueFolder
from airtally.sources.tables import overwrite_table

log = logging.getLogger(__name__)


def fit(
    df: DataFrame,
    feature_cols: Sequence[str],
    stages: Sequence[Estimator],
    output: str,
    prior: float,
) -> PipelineModel:
    """Assemble ``feature_cols`` into a ``features`` vector, fit the stages and save the model.

    If ``df`` is empty, the model always predicts ``prior``; this is noted in the log and the
    quality report. Each fit is saved as a new numbered version.
    """
    if df.isEmpty():
        log.warning(
            "Nothing to learn from: the model in %s always predicts %s", output, prior
        )
        fallback_sql = f"SELECT *, DOUBLE({prior}) AS prediction FROM __THIS__"
        model = PipelineModel([SQLTransformer(statement=fallback_sql)])
    else:
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        model = Pipeline(stages=[assembler, *stages]).fit(df)
    model_dir = Folder(df.sparkSession, f"{output}/model")
    staging_dir = UniqueFolder(df.sparkSession, model_dir.path, "_draft-")
    model.save(staging_dir.path)
    staging_dir.publish_as(f"{max(map(int, model_dir.names()), default=0) + 1:06}")
    return model


def is_learned(model: PipelineModel) -> bool:
    """Return whether the model was trained on data, as opposed to being the constant fallback."""
    return not isinstance(model.stages[0], SQLTransformer)


def fit_classifier(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, output: str
) -> PipelineModel:
    """Fit and save a lightly regularised logistic regression for a boolean label."""
    regression = LogisticRegression(family="binomial", regParam=0.003)
    labelled = df.withColumn("label", col(label_col).cast("double"))
    return fit(labelled, feature_cols, [regression], output, prior=0.5)


def load_model(output: str) -> PipelineModel:
    """Load the latest model version saved in ``output``."""
    model_dir = Folder(SparkSession.active(), f"{output}/model")
    if not (versions := model_dir.names()):
        raise FileNotFoundError(f"no model is stored in {output}")
    return PipelineModel.load(f"{model_dir.path}/{versions[-1]}")


def with_prediction(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the prediction as ``output_col``; for a classifier, the positive-class probability."""
    scored = model.transform(df)
    is_classifier = "probability" in scored.columns
    prediction = (
        vector_to_array(scored.probability)[1] if is_classifier else scored.prediction
    )
    return scored.select(*df.columns, prediction.alias(output_col))


def report_quality(df: DataFrame, metrics: Mapping[str, Column], output: str) -> None:
    """Aggregate ``df`` into one row of metrics, write it to the ``quality`` table and log it."""
    quality = df.agg(*(metric.alias(name) for name, metric in metrics.items()))
    log.info(
        "Model in %s: %s",
        output,
        overwrite_table(quality, f"{output}/quality").first().asDict(),
    )


def report_classifier_quality(
    model: PipelineModel,
    predictions: DataFrame,
    label_col: str,
    probability_col: str,
    output: str,
) -> None:
    """Report the area under the ROC curve and the calibration of materialized predictions."""
    is_positive = col(label_col)
    ranked = with_rank_stats(
        predictions.withColumn("negative", (~is_positive).cast("int")),
        [],
        probability_col,
        amounts={"negatives": "negative"},
    )
    negatives_below = (
        col("standing.negatives_before") + col("standing.negatives_equal") / 2
    )
    metrics = {
        "rows": count("*"),
        "roc_area": avg(
            when(is_positive, try_divide(negatives_below, "standing.negatives_total"))
        ),
        "mean_probability": avg(probability_col),
        "true_fraction": avg(is_positive.cast("int")),
        "is_learned": lit(is_learned(model)),
    }
    report_quality(ranked, metrics, output)
