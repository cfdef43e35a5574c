"""Template-based weather reports for each city, local date and language."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    trim,
    try_divide,
    when,
)

from skyledger.functions.readings import null_if_out_of_range
from skyledger.functions.text import empty_to_null, format_fixed_point, format_template
from skyledger.functions.times import local_date
from skyledger.operators.observations import get_city_observations
from skyledger.operators.partitions import estimate_partition_count
from skyledger.sources.tables import Table

# Sentence templates by language. A sentence is omitted if its values are missing.
REPORT_TEMPLATES = {
    "en": {
        "heading": "Weather in {} on {}.",
        "sky": "The most frequent condition was {}.",
        "range": "Temperatures ranged from {} °C to {} °C and averaged {} °C.",
        "humidity": "Humidity averaged {}%.",
        "wind": "Winds reached {} m/s.",
    },
    "ko": {
        "heading": "{}의 {} 날씨입니다.",
        "sky": "가장 자주 관측된 날씨는 {}입니다.",
        "range": "최저 기온은 {}도, 최고 기온은 {}도, 평균 기온은 {}도였습니다.",
        "humidity": "평균 습도는 {}%였습니다.",
        "wind": "바람은 최대 초속 {}미터로 불었습니다.",
    },
}


def compute_daily_metrics(
    facts: DataFrame, cities: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Aggregate in-range readings per city and date in `zone`, with the city name and most frequent description.

    The partition count scales with the input, keeping per-task data bounded in the aggregation and any later sort.
    """
    num_partitions = estimate_partition_count(facts)
    temp = null_if_out_of_range("temp")
    humidity = null_if_out_of_range("humidity")
    # Pre-aggregate by description to find the mode without an in-memory frequency table.
    per_description = (
        get_city_observations(facts)
        .select(
            "city_id",
            local_date("ts", zone).alias("report_date"),
            "description",
            "temp",
            "humidity",
            "wind_speed",
        )
        .repartition(num_partitions, "city_id", "report_date")
        .groupBy("city_id", "report_date", "description")
        .agg(
            count("*").alias("rows"),
            F.min(temp).alias("temp_min"),
            F.max(temp).alias("temp_max"),
            F.sum(temp).alias("temp_sum"),
            count(temp).alias("temps"),
            F.sum(humidity).alias("humidity_sum"),
            count(humidity).alias("humidities"),
            F.max(null_if_out_of_range("wind_speed")).alias("wind_max"),
        )
    )
    frequency_order = when(
        isnotnull("description"), struct(-col("rows"), "description")
    )
    metrics = per_description.groupBy("city_id", "report_date").agg(
        F.sum("rows").alias("observations"),
        F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"),
        try_divide(F.sum("temp_sum"), F.sum("temps")).alias("temp_mean"),
        try_divide(F.sum("humidity_sum"), F.sum("humidities")).alias("humidity_mean"),
        F.max("wind_max").alias("wind_max"),
        min_by("description", frequency_order).alias("top_description"),
    )
    return metrics.repartition(num_partitions, "city_id").join(
        cities.select("city_id", "name"), "city_id"
    )


def report_table(spark: SparkSession, folder: str) -> Table:
    schema = """city_id BIGINT, report_date DATE, name STRING, observations BIGINT, temp_min DOUBLE,
        temp_max DOUBLE, temp_mean DOUBLE, humidity_mean DOUBLE, wind_max DOUBLE, top_description STRING,
        report STRING, lang STRING"""
    sort_columns = ("city_id", "report_date")
    return Table(
        spark,
        folder,
        "daily_reports",
        schema,
        "lang",
        sort_by=sort_columns,
        many_partitions=False,
    )


def write_reports(
    facts: DataFrame,
    cities: DataFrame,
    folder: str,
    languages: Sequence[str] = ("en", "ko"),
    zone: str = "Asia/Seoul",
) -> Table:
    """Write the report table, overwriting the given language partitions. All languages share the same metrics."""
    if not languages or set(languages) - set(REPORT_TEMPLATES):
        raise ValueError(
            f"choose languages from {sorted(REPORT_TEMPLATES)}, not {list(languages)}"
        )
    localized_reports = (
        struct(lit(lang).alias("lang"), _report(lang).alias("report"))
        for lang in dict.fromkeys(languages)
    )
    table = report_table(facts.sparkSession, folder).create()
    table.overwrite_partitions(
        compute_daily_metrics(facts, cities, zone).select(
            "*", inline(array(*localized_reports))
        )
    )
    return table


def look_up(reports: Table, city: int | str, lang: str) -> DataFrame:
    """Return a city's reports in one language, newest first. `city` is an id or a name."""
    column = "name" if isinstance(city, str) else "city_id"
    return reports.read([lang]).filter(col(column) == city).orderBy(desc("report_date"))


def _report(lang: str) -> Column:
    template_args = {
        "heading": [col("name"), col("report_date")],
        "sky": [empty_to_null(trim("top_description"))],
        "range": [
            format_fixed_point(col(name), 1)
            for name in ("temp_min", "temp_max", "temp_mean")
        ],
        "humidity": [format_fixed_point(col("humidity_mean"), 1)],
        "wind": [format_fixed_point(col("wind_max"), 1)],
    }
    return concat_ws(
        " ",
        *(
            format_template(template, *template_args[section])
            for section, template in REPORT_TEMPLATES[lang].items()
        ),
    )
