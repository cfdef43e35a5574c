"""Queries for report generation, training data and report scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.reports import daily, dataset, generation, scoring, writer
from skyledger.scratch import create_scratch_folder
from skyledger.sources.tables import read_input, read_inputs

LANGUAGES = ["en", "ko"]


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write English and Korean reports for each city and local date, then read the table back."""
    facts, cities = read_inputs(spark, data_dir, "weather_raw", "cities")
    reports = daily.write_reports(
        facts, cities, create_scratch_folder(spark), LANGUAGES
    ).read()
    key_columns = ["city_id", "report_date", "lang"]
    return reports.select(*key_columns, *reports.drop(*key_columns).columns)


def build_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text pairs as train, val and test splits, then read them back."""
    folder = create_scratch_folder(spark)
    dataset.write_dataset(read_input(spark, data_dir, "current_docs"), folder)
    return dataset.read_dataset(spark, folder)


def score_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROUGE-1 and ROUGE-2 for each generated report against the editors' reference text."""
    return scoring.score_candidates(
        *read_inputs(spark, data_dir, "report_candidates", "report_targets")
    )


def rank_report_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model checkpoints for each language by mean ROUGE-L."""
    return scoring.rank_models(
        *read_inputs(spark, data_dir, "report_candidates", "report_targets")
    )


def learn_report_writer(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2024, 6, 15)
) -> DataFrame:
    """Train on the editors' reports before `held_out_from` and generate reports for the holdout period."""
    targets, facts, cities = read_inputs(
        spark, data_dir, "report_targets", "weather_raw", "cities"
    )
    labelled_days = writer.build_labelled_days(
        targets.filter(col("lang").isin(LANGUAGES)),
        daily.compute_daily_metrics(facts, cities),
    )
    return writer.train_and_evaluate(
        labelled_days, held_out_from, create_scratch_folder(spark)
    )


def batch_model_reports(
    spark: SparkSession, data_dir: str, checkpoints: str | None = None
) -> DataFrame:
    """Generate reports per city and UTC date with the best model. `checkpoints` overrides the checkpoint table path."""
    facts, cities = read_inputs(spark, data_dir, "weather_raw", "cities")
    checkpoints_df = (
        spark.read.parquet(checkpoints)
        if checkpoints
        else read_input(spark, data_dir, "report_models")
    )
    return generation.write_with_model(
        daily.compute_daily_metrics(facts, cities),
        generation.load_best_checkpoint(checkpoints_df),
        LANGUAGES,
    )
