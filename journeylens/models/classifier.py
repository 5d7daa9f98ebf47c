"""Logistic regression and evaluation metrics shared by the propensity and sentiment models."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_HASHED_FEATURES = 2**11
_SCORE_DECIMALS = 4


def log_scale(value: Column | str) -> Column:
    """Log-transform a count or duration to limit the influence of outliers on the fit."""
    return F.log1p(F.greatest(value, F.lit(0)))


def with_hashed_features(
    df: DataFrame, feature_columns: dict[str, Column]
) -> DataFrame:
    """Add the ``features`` vector. Feature hashing needs no vocabulary and handles nulls and unseen categories."""
    input_columns = {f"_input_{name}": value for name, value in feature_columns.items()}
    hasher = FeatureHasher(
        inputCols=list(input_columns),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    return hasher.transform(df.withColumns(input_columns)).drop(*input_columns)


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    output_col: str,
    penalty: float,
    max_iterations: int = 25,
) -> DataFrame:
    """Fit the boolean ``label_col`` on the ``features`` of ``train_df`` and add its probability to ``scoring_df``.

    The L2 ``penalty`` is relative to the total loss, so regularization stabilizes small training sets and has
    little effect on large ones. If the training set is empty, every row gets a probability of 0.5.
    """
    train_count = train_df.count()
    if not train_count:
        return scoring_df.drop("features").withColumn(output_col, F.lit(0.5))
    estimator = LogisticRegression(
        family="binomial",
        regParam=penalty / train_count,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    )
    model = estimator.fit(
        train_df.select("features", F.col(label_col).cast("double").alias("label"))
    )
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(scoring_df).select(
        *scoring_df.drop("features").columns, probability.alias(output_col)
    )


def evaluate_predictions(
    holdout_df: DataFrame, label_col: str, probability: Column
) -> DataFrame:
    """Evaluate ``probability`` against ``label_col``, returning one row with calibration, Brier score and ROC AUC.

    Rows are first grouped by probability rounded to four decimals, so the ROC curve has at most 10,001 points.
    """
    is_positive = F.col(label_col)
    score_bins = holdout_df.groupBy(
        F.round(probability, _SCORE_DECIMALS).alias("score")
    ).agg(
        F.count_if(is_positive).cast("double").alias("positives"),
        F.count_if(~is_positive).cast("double").alias("negatives"),
        F.sum(probability).alias("expected"),
        F.sum(F.pow(probability - is_positive.cast("double"), 2)).alias(
            "squared_error"
        ),
    )
    cumulative_window = Window.orderBy("score").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    negatives_below = (
        F.sum("negatives").over(cumulative_window) - F.col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    row_count = positives + negatives
    return score_bins.withColumn("outranked", negatives_below).agg(
        F.coalesce(row_count, F.lit(0)).cast("long").alias("held_out_rows"),
        F.try_divide(positives, row_count).alias("positive_rate"),
        F.try_divide(F.sum("expected"), row_count).alias("mean_probability"),
        F.try_divide(F.sum("squared_error"), row_count).alias("brier_score"),
        F.try_divide(
            F.sum(F.col("positives") * F.col("outranked")), positives * negatives
        ).alias("roc_auc"),
    )
