"""Predict the risk that part of a claim is disallowed, using logistic regression on features known at filing time."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, log

from erario.models import evaluation
from erario.runtime import materialize, create_small_df
from erario.schema import CATEGORY, TEXT

FEATURES = {"category": TEXT, "document": TEXT, "log_amount": "double"}
# Feature hashing keeps the model size fixed, however many spellings of a category there are.
NUM_HASHED_FEATURES = 1 << 12
AMOUNT_BINS_PER_LOG_UNIT = 10


def train_and_test(expenses: DataFrame, path: str, held_out_from: int) -> DataFrame:
    """Train on earlier years and save the model, then score the held-out years with the saved copy and report ROC AUC."""
    train_df, test_df = evaluation.split_by_year(
        build_labelled_examples(expenses), held_out_from
    )
    train(train_df, path)
    predictions = predict(load(path), test_df)
    evaluation.report(
        expenses.sparkSession, path, area_under_roc=area_under_roc(predictions)
    )
    return predictions


def build_labelled_examples(expenses: DataFrame) -> DataFrame:
    """Filter to positive-amount expenses with a known outcome and add the ``disallowed`` label."""
    examples = expenses.filter(
        (col("valor_documento") > 0) & col("valor_glosa").isNotNull()
    )
    return examples.withColumn("disallowed", col("valor_glosa") > 0)


def train(examples: DataFrame, path: str) -> None:
    """Fit the model to the output of :func:`build_labelled_examples` and save it to ``path``, which must not exist.

    Identical examples are aggregated into one weighted row, so the expenses are scanned once and the
    optimiser iterates over a small table.
    """
    weighted_df = (
        _with_features(examples)
        .groupBy(*FEATURES, col("disallowed").cast("double").alias("label"))
        .count()
    )
    # One synthetic example per class keeps the fit well defined when the data is empty or has only one class.
    columns = {**FEATURES, "label": "double", "count": "bigint"}
    prior = create_small_df(
        examples.sparkSession,
        columns,
        [(None, None, 0.0, 0.0, 1), (None, None, 0.0, 1.0, 1)],
    )
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        LogisticRegression(
            weightCol="count",
            regParam=1e-4,
            standardization=False,
            maxIter=50,
            tol=1e-4,
        ),
    ]
    Pipeline(stages=stages).fit(
        materialize(weighted_df.unionByName(prior), "training-cells")
    ).save(path)


def load(path: str) -> PipelineModel:
    """Load the model saved by :func:`train`."""
    return PipelineModel.load(path)


def predict(model: PipelineModel, expenses: DataFrame) -> DataFrame:
    """Add the predicted ``risk`` to ``expenses``. Missing and unseen feature values do not contribute to it."""
    scored = model.transform(_with_features(expenses))
    return scored.select(
        *expenses.columns, vector_to_array("probability")[1].alias("risk")
    )


def area_under_roc(predictions: DataFrame) -> float:
    """Compute the ROC AUC of ``risk`` against the ``disallowed`` label; 0.5 is random and 1 is perfect."""
    weighted_df = predictions.groupBy(
        "risk", col("disallowed").cast("double").alias("label")
    ).count()
    return BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count", numBins=0
    ).evaluate(weighted_df)


def _with_features(expenses: DataFrame) -> DataFrame:
    log_amount = (
        floor(log("valor_documento") * AMOUNT_BINS_PER_LOG_UNIT)
        / AMOUNT_BINS_PER_LOG_UNIT
    )
    features = {
        "category": col(CATEGORY),
        "document": col("tipo_documento"),
        "log_amount": log_amount,
    }
    return expenses.withColumns(features)
