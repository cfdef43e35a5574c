"""Classification of weather conditions from measurements."""

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, isnotnull, lit

from skyledger.functions.readings import null_if_not_finite
from skyledger.functions.times import day_start
from skyledger.operators.flatten import (
    extract_current_details,
    deduplicate_document_rows,
)
from skyledger.scratch import materialize

_FEATURE_COLUMNS = [
    "temp",
    "feels_like",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_gust",
    "cloud_cover",
    "visibility",
]
# Lower than any real measurement, so that a tree split can isolate missing values.
_MISSING_SENTINEL = -1e4


def predict_condition_groups(
    documents: DataFrame, holdout_start: date, seed: int = 42
) -> DataFrame:
    """Predict the condition group of every response that lacks one or was fetched on or after `holdout_start`."""
    feature_values = array(
        *(
            coalesce(
                null_if_not_finite(col(name).cast("double")), lit(_MISSING_SENTINEL)
            )
            for name in _FEATURE_COLUMNS
        )
    )
    is_training = isnotnull("condition_group") & (
        col("fetched_at") < day_start(holdout_start)
    )
    responses = deduplicate_document_rows(
        extract_current_details(documents).filter(
            isnotnull("temp") & isnotnull("humidity")
        )
    )
    features_df = materialize(
        responses.select(
            "doc_id",
            col("condition_group").alias("reported_group"),
            feature_values.alias("measures"),
            is_training.alias("is_training"),
        )
    ).withColumn("features", array_to_vector(col("measures")))
    training_df = features_df.filter("is_training")
    scoring_df = features_df.filter(~col("is_training"))

    indexer = StringIndexer(inputCol="reported_group", outputCol="label").fit(
        training_df
    )
    if len(labels := indexer.labels) < 2:
        constant_prediction = lit(labels[0] if labels else None).cast("string")
        return scoring_df.select(
            "doc_id", "reported_group", constant_prediction.alias("predicted_group")
        )
    classifier = RandomForestClassifier(
        numTrees=8,
        # A large number of classes needs finer bins and deeper trees with balanced splits.
        maxDepth=min(30, max(8, 2 * len(labels).bit_length())),
        maxBins=max(64, 2 * len(labels)),
        impurity="entropy",
        minInstancesPerNode=3,
        featureSubsetStrategy="all",
        seed=seed,
    )
    predictions = classifier.fit(indexer.transform(training_df)).transform(scoring_df)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_group", labels=labels
    )
    return label_decoder.transform(predictions).select(
        "doc_id", "reported_group", "predicted_group"
    )
