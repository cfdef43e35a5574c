"""A template-based report generator trained on the editors' reports.

Training converts every sentence into a pattern, replacing the city name, the weather description
and all numbers with placeholders. It then learns which daily metric each placeholder represents,
and which pattern the editors use at each sentence position given each feature (the `cue` column),
such as the weather description or a temperature bin. Generation picks the highest-confidence rule
among those whose feature matches (a decision list: Yarowsky, 1994). Training is purely count-based,
so the same data produces the same model.
"""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    count,
    current_timestamp,
    explode,
    explode_outer,
    floor,
    get,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    printf,
    regexp_extract_all,
    regexp_replace,
    replace,
    rint,
    size,
    sort_array,
    split,
    struct,
    translate,
    trim,
    when,
    xxhash64,
    zip_with,
)

from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.text import (
    empty_to_null,
    normalize_text,
    format_template,
    tokens,
)
from skyledger.operators.keyed import join_skewed, get_last_per_key
from skyledger.reports.scoring import rouge_n
from skyledger.scratch import materialize, workspace
from skyledger.sources.tables import Table

# Unicode private-use characters mark the placeholders in a pattern.
_NAME_GAP = chr(0xE000)
_SKY_GAP = chr(0xE001)
_NUMBER_GAP = chr(0xE002)
_PLACEHOLDER_PATTERN = f"[{_NAME_GAP}{_SKY_GAP}{_NUMBER_GAP}]"
_NUMBER_PATTERN = r"(?<!\d)-?\d+(?:\.\d+)?"

# The metrics a numeric placeholder can represent, with the bin widths used to derive features.
_METRIC_BIN_WIDTHS = {
    "temp_max": 2.0,
    "temp_min": 2.0,
    "temp_mean": 2.0,
    "wind_max": 1.0,
    "humidity_mean": 5.0,
}
_TEMPLATE_FIELDS = ["name", "sky", *_METRIC_BIN_WIDTHS]


@dataclass(frozen=True)
class Hyperparameters:
    """Training settings for the report generator.

    `smoothing` is added to every feature's count, so that rare features get lower confidence.
    A sentence position is generated if at least `min_share` of the reports have it. `seed` breaks ties.
    """

    seed: int = 42
    smoothing: float = 8.0
    min_share: float = 0.5


def model_table(spark: SparkSession, folder: str) -> Table:
    """Return the rules table. `template` is a printf format string, and `gaps` lists the template fields it uses."""
    schema = """lang STRING, position INT, cue STRING, confidence DOUBLE, agreement DOUBLE, template STRING,
        gaps ARRAY<STRING>"""
    return Table(spark, folder, "writer_model", schema)


def runs_table(spark: SparkSession, folder: str) -> Table:
    schema = """trained_at TIMESTAMP, held_out_from DATE, seed BIGINT, smoothing DOUBLE,
        min_share DOUBLE, held_out_reports BIGINT, rouge1_f1 DOUBLE"""
    return Table(spark, folder, "writer_runs", schema)


def build_labelled_days(targets: DataFrame, days: DataFrame) -> DataFrame:
    """Join the editors' non-empty reports to the output of `compute_daily_metrics` on city and date."""
    valid_reports = targets.filter((col("report_text") != "") & isnotnull("lang"))
    return join_skewed(valid_reports, days, ["city_id", "report_date"])


def train_and_evaluate(
    labelled_days: DataFrame,
    held_out_from: date,
    folder: str,
    parameters: Hyperparameters = Hyperparameters(),
) -> DataFrame:
    """Train on reports before `held_out_from`, generate the rest from the saved model, and record their score."""
    spark = labelled_days.sparkSession
    labelled_days = materialize(labelled_days)
    model = train(
        labelled_days.filter(col("report_date") < held_out_from), folder, parameters
    )
    held_out_df = labelled_days.filter(col("report_date") >= held_out_from)
    predictions = materialize(
        write(held_out_df.drop("report_text"), model.read(), ["report_id", "lang"])
    )
    pairs = predictions.join(held_out_df.drop("lang"), "report_id").withColumnRenamed(
        "written_text", "candidate_text"
    )
    scores = rouge_n(
        pairs.select("report_id", "candidate_text", "report_text"),
        "report_id",
        sizes=(1,),
    )
    settings = {
        name: lit(value)
        for name, value in {
            **asdict(parameters),
            "held_out_from": held_out_from,
        }.items()
    }
    run_metrics = scores.agg(
        count("*").alias("held_out_reports"), avg("rouge1_f1").alias("rouge1_f1")
    )
    runs_table(spark, folder).create().append(
        run_metrics.withColumns({**settings, "trained_at": current_timestamp()})
    )
    return predictions


def train(
    labelled_days: DataFrame,
    folder: str,
    parameters: Hyperparameters = Hyperparameters(),
) -> Table:
    """Learn rules from the output of `build_labelled_days` and overwrite the model table in `folder`."""
    table = model_table(labelled_days.sparkSession, folder).create()
    with workspace(labelled_days.sparkSession) as materializer:
        sentences = materializer(_extract_sentences(labelled_days))
        rules = _rules(sentences, parameters).join(
            _infer_placeholder_fields(sentences), ["lang", "pattern"], "left"
        )
        table.replace(
            rules.withColumn("gaps", coalesce("gaps", array())).withColumn(
                "template", _build_template()
            )
        )
    return table


def write(days: DataFrame, model: DataFrame, key: list[str]) -> DataFrame:
    """Generate `written_text` for each `key` in `days`, which has the `compute_daily_metrics` columns and `lang`.

    The text always includes the city name. It is null only for a language that the model has not seen.
    """
    field_values = [
        col("name"),
        _normalised_description(),
        *(rint(name).cast("long") for name in _METRIC_BIN_WIDTHS),
    ]
    available_fields = concat_ws(
        ",",
        *(
            when(value.isNotNull(), name)
            for name, value in zip(_TEMPLATE_FIELDS, field_values)
        ),
    )
    features = {
        f"cue{index}": feature for index, feature in enumerate(_feature_columns())
    }
    days = days.withColumns({"at_hand": available_fields, **features})

    # Rank the rules once per distinct lookup key; each day then only joins on its few features.
    lookup_key = ["lang", "at_hand", "cue"]
    distinct_keys = (
        days.withColumn("cue", explode(array(*features))).select(*lookup_key).distinct()
    )
    eligible_rules = distinct_keys.join(model, ["lang", "cue"]).filter(
        size(array_except("gaps", split("at_hand", ","))) == 0
    )
    best_rules = get_last_per_key(
        eligible_rules,
        [*lookup_key, "position"],
        ["confidence", "agreement", "template"],
    )
    rule = struct("position", "confidence", "agreement", "template")
    rule_lookup = materialize(
        best_rules.groupBy(*lookup_key).agg(collect_list(rule).alias("rules"))
    )
    for feature in features:
        days = days.join(
            rule_lookup.toDF("lang", "at_hand", feature, f"{feature}_rules"),
            ["lang", "at_hand", feature],
            "left",
        )
    candidate_rules = sort_array(
        concat(*(coalesce(f"{feature}_rules", array()) for feature in features))
    )
    days = days.withColumn("offered", evaluate_once(candidate_rules))

    def is_best_for_position(candidate: Column, index: Column) -> Column:
        return ~candidate["position"].eqNullSafe(get("offered", index + 1)["position"])

    template = array_join(F.filter("offered", is_best_for_position)["template"], " ")
    rendered_df = days.withColumn(
        "text", evaluate_once(printf(template, *field_values))
    )
    text = empty_to_null(col("text"))
    text_with_city = when(contains(text, "name"), text).otherwise(
        concat_ws(": ", "name", text)
    )
    languages = model.select("lang", lit(True).alias("is_known")).distinct()
    written_text = when(col("is_known"), text_with_city).alias("written_text")
    return rendered_df.join(languages, "lang", "left").select(*key, written_text)


def _normalised_description() -> Column:
    return empty_to_null(normalize_text("top_description"))


def _feature_columns() -> list[Column]:
    """Return a day's feature columns. A feature is null if its input value is missing."""
    bins = (
        format_template(f"{name}={{}}", floor(col(name) / width))
        for name, width in _METRIC_BIN_WIDTHS.items()
    )
    return [
        format_template("lang={}", col("lang")),
        format_template("sky={}", _normalised_description()),
        *bins,
    ]


def _build_template() -> Column:
    def append_format_specifier(segment: Column, field: Column) -> Column:
        return concat_ws(
            "",
            segment,
            format_template("%{}$s", array_position(lit(_TEMPLATE_FIELDS), field)),
        )

    segments = split(replace(col("pattern"), lit("%"), lit("%%")), _PLACEHOLDER_PATTERN)
    return array_join(zip_with(segments, "gaps", append_format_specifier), "")


def _extract_sentences(labelled_days: DataFrame) -> DataFrame:
    """Return one row per sentence, with its `pattern` and the values extracted for its placeholders."""
    text = replace(
        regexp_replace("report_text", _PLACEHOLDER_PATTERN, ""),
        col("name"),
        lit(_NAME_GAP),
    )
    text = replace(text, coalesce(_normalised_description(), lit("")), lit(_SKY_GAP))
    text = trim(regexp_replace(text, r"[\s\p{Z}]+", " "))
    sentences = labelled_days.withColumn(
        "cues", array_compact(array(*_feature_columns()))
    ).select(
        "lang",
        "cues",
        *_METRIC_BIN_WIDTHS,
        posexplode(split(text, r"(?<=[.!?]) ")).alias("position", "sentence"),
    )
    return sentences.withColumns(
        {
            "pattern": regexp_replace("sentence", _NUMBER_PATTERN, _NUMBER_GAP),
            "written": regexp_extract_all(
                "sentence", lit(f"{_PLACEHOLDER_PATTERN}|{_NUMBER_PATTERN}"), 0
            ),
        }
    ).drop("sentence")


def _rules(sentences: DataFrame, parameters: Hyperparameters) -> DataFrame:
    """Find and score the frequent patterns for each sentence position and feature.

    `confidence` measures how well the feature predicts the editors' choice. Among a feature's patterns,
    `agreement` is highest for the one that shares the most words with the others. It is computed from
    per-word counts, which avoids a pairwise comparison of patterns.
    """
    group_key = ["lang", "position", "cue"]
    words = array_distinct(tokens(translate("pattern", _NUMBER_GAP, "0")))
    pattern_counts = (
        sentences.withColumn("cue", explode("cues"))
        .groupBy(*group_key, "pattern")
        .count()
    )
    pattern_counts = pattern_counts.withColumn("words", words)
    group_stats = pattern_counts.groupBy(*group_key).agg(
        F.sum("count").alias("total"),
        F.max("count").alias("top_count"),
        (F.sum(col("count") * size("words")) / F.sum("count")).alias("usual_size"),
    )
    position_counts = sentences.groupBy("lang", "position").count()
    report_counts = position_counts.filter("position = 0").select(
        "lang", col("count").alias("reports")
    )
    frequent_positions = position_counts.join(report_counts, "lang").filter(
        col("count") >= parameters.min_share * col("reports")
    )

    pattern_words = pattern_counts.withColumn("word", explode_outer("words"))
    word_counts = pattern_words.groupBy(*group_key, "word").agg(
        F.sum("count").alias("uses")
    )
    frequent_pattern_words = join_skewed(pattern_words, group_stats, group_key).filter(
        3 * col("count") >= col("top_count")
    )
    confidence = (col("top_count") / (col("total") + parameters.smoothing)).alias(
        "confidence"
    )
    combined_size = (size("words") + col("usual_size") + 1).alias("both_sizes")
    tie_break = pmod(xxhash64(lit(parameters.seed), "pattern"), lit(1000)) * 1e-9
    return (
        join_skewed(frequent_pattern_words, word_counts, [*group_key, "word"], "left")
        .groupBy(*group_key, "pattern", confidence, combined_size)
        .agg(coalesce(F.sum("uses"), lit(0)).alias("shared"))
        .withColumn("agreement", col("shared") / col("both_sizes") + tie_break)
        .join(frequent_positions.select("lang", "position"), ["lang", "position"])
    )


def _infer_placeholder_fields(sentences: DataFrame) -> DataFrame:
    """Infer each pattern's placeholder fields (`gaps`). A number maps to the metric with the lowest total error."""
    placeholders = sentences.select(
        "lang",
        "pattern",
        *_METRIC_BIN_WIDTHS,
        posexplode("written").alias("gap_no", "text"),
    )

    def compute_total_error(metric: str) -> Column:
        # Cap the error so that one faulty reading cannot outweigh many good ones.
        error = least(F.abs(col("text").try_cast("double") - col(metric)), lit(3.0))
        return struct(
            F.sum(floor(error * 100)).alias("error"), lit(metric).alias("figure")
        )

    nearest_metric = least(*map(compute_total_error, _METRIC_BIN_WIDTHS))["figure"]
    text_field = when(bool_or(col("text") == _NAME_GAP), "name").when(
        bool_or(col("text") == _SKY_GAP), "sky"
    )
    inferred_fields = placeholders.groupBy("lang", "pattern", "gap_no").agg(
        text_field.otherwise(nearest_metric).alias("meaning")
    )
    ordered_fields = sort_array(collect_list(struct("gap_no", "meaning")))["meaning"]
    return inferred_fields.groupBy("lang", "pattern").agg(ordered_fields.alias("gaps"))
