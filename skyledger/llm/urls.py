"""URL filtering with a curated list of hosts and paths, followed by association rules mined from labelled pages."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from skyledger.llm.corpus import create_literal_table
from skyledger.llm.words import ascii_lower, null_to_empty_string, index_range, terms
from skyledger.operators.keyed import join_skewed
from skyledger.scratch import materialize, workspace

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_UNWANTED = "unwanted"
_RULE_SCHEMA = "key string, antecedent array<string>, support bigint, confidence double"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds that a token itemset must meet to become a rule.

    A rule's support is the number of unwanted pages that contain all its tokens. It must be at least
    `min_pages`, at least the `min_support` fraction of all labelled pages, and at least the
    `min_confidence` fraction of the pages that the rule matches.
    """

    min_support: float = 0.001
    min_pages: int = 5
    min_confidence: float = 0.9


def build_url_list(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build the curated rules for `classify_urls` from entries like `{"example.org/ads/": "block"}`."""
    return create_literal_table(
        spark, list(verdicts.items()), "rule string, verdict string"
    )


def mine_block_rules(
    labelled_pages: DataFrame,
    curated_rules: DataFrame,
    config: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Mine association rules for blocking URLs from pages with a `url` and a boolean `unwanted` label.

    The verdict of a matching curated rule overrides the label. Each row is one example, and unlabelled
    rows are ignored. No rules are returned if there are too few unwanted pages. Each rule has its
    `antecedent` tokens, `support`, `confidence`, and its rarest token as the `key` of an inverted index.
    Rules that are supersets of another rule are omitted.

    Itemsets are extended one token at a time from their conditional pattern bases, as in FP-growth, and
    every token of a page is considered. An itemset is pruned only when it cannot yield a new rule: it is
    infrequent, it already contains a rule, or it matches the same pages with one of its tokens removed.
    """
    spark = labelled_pages.sparkSession
    with workspace(spark) as checkpoint:
        label = coalesce(col("listed.verdict") == "block", _UNWANTED).alias(_UNWANTED)
        pages = checkpoint(
            _with_listed_rule(
                checkpoint(_parse_urls(labelled_pages, _UNWANTED)), curated_rules
            )
            .select("row", label, "tokens")
            .dropna()
        )
        n_pages, n_unwanted = pages.agg(count("*"), count_if(_UNWANTED)).first()
        min_support_count = max(config.min_pages, config.min_support * n_pages, 1)
        if n_unwanted < min_support_count:
            return create_literal_table(spark, [], _RULE_SCHEMA)
        counts = [lit(1).alias("pages"), col(_UNWANTED).cast("int").alias("support")]
        page_tokens = pages.select("row", *counts, explode("tokens").alias("token"))
        is_frequent = col("support") >= min_support_count
        confidence = col("support") / col("pages")
        frequent_tokens = checkpoint(
            _sum_pages_and_support(page_tokens, "token").filter(is_frequent)
        )
        itemsets, paths = frequent_tokens.select(
            array("token").alias("stem"), "pages", "support"
        ), _build_token_paths(page_tokens, frequent_tokens)
        all_itemsets = itemsets
        while not (
            frontier := itemsets.filter(confidence < config.min_confidence)
        ).isEmpty():
            pattern_bases = join_skewed(
                _extend_prefixes(paths).filter(size("rest") > 0),
                frontier,
                ["stem"],
                "left_semi",
            )
            paths = checkpoint(_sum_pages_and_support(pattern_bases, "stem", "rest"))
            itemsets = checkpoint(
                _prune_redundant_itemsets(
                    _sum_pages_and_support(_extend_prefixes(paths), "stem").filter(
                        is_frequent
                    ),
                    frontier,
                )
            )
            all_itemsets = all_itemsets.unionByName(itemsets)
        rule_columns = [
            col("stem")[0].alias("key"),
            sort_array("stem").alias("antecedent"),
        ]
        rules = all_itemsets.filter(confidence >= config.min_confidence)
        return materialize(
            rules.select(*rule_columns, "support", confidence.alias("confidence"))
        )


def classify_urls(
    pages: DataFrame, curated_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return the `host`, `path`, `verdict` and matching rules for each row of `pages` (`page_id`, `url`).

    A curated rule is a host followed by a path prefix. It matches URLs on that host or its subdomains
    whose path starts with the prefix. The longest match sets the verdict and is returned as `rule`; ties
    resolve to blocking. Other pages are blocked if they contain all tokens of a mined rule; the match
    with the highest confidence is returned as `mined_rule` with its `confidence`. A null URL, or one
    without `://`, has an empty host and path and is allowed. Null and duplicate ids are passed through,
    and other columns are ignored.
    """
    parsed = materialize(_parse_urls(pages, "page_id"))
    best_mined_rule = F.max(struct("confidence", "support", "antecedent")).alias(
        "mined"
    )
    with_rules = _with_listed_rule(parsed, curated_rules).join(
        _match_rules(parsed, mined_rules).groupBy("row").agg(best_mined_rule),
        "row",
        "left",
    )
    mined_verdict = when(col("mined").isNotNull(), "block").otherwise("allow")
    return with_rules.select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        coalesce("listed.verdict", mined_verdict).alias("verdict"),
        array_join("mined.antecedent", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _parse_urls(pages: DataFrame, passthrough_column: str) -> DataFrame:
    """Parse each URL. `row` is a reliable id only once materialized, because a retry could assign different values."""
    parts = [
        ascii_lower(_part(1)).alias("host"),
        _part(2).alias("path"),
        _tokens().alias("tokens"),
    ]
    return pages.select(
        monotonically_increasing_id().alias("row"), passthrough_column, *parts
    )


def _with_listed_rule(parsed: DataFrame, curated_rules: DataFrame) -> DataFrame:
    """Add a `listed` struct with the longest matching curated rule and its verdict."""

    def host_suffix(depth: Column) -> Column:
        return call_function("substring_index", col("host"), lit("."), -1 - depth)

    rules = curated_rules.select(
        "rule",
        "verdict",
        ascii_lower(substring_index("rule", "/", 1)).alias("domain"),
        regexp_extract("rule", "(?s)/.*", 0).alias("prefix"),
    ).filter("domain != ''")
    max_depth = rules.agg(F.max(_count_host_labels("domain"))).first()[0] or 0
    host_suffixes = transform(
        index_range(least(_count_host_labels("host"), lit(max_depth))), host_suffix
    )
    page_domains = parsed.select("row", "path", explode(host_suffixes).alias("domain"))
    matches = join_skewed(page_domains, rules, ["domain"]).filter(
        col("path").startswith(col("prefix"))
    )
    longest_match = F.max(struct(length("rule"), "verdict", "rule")).alias("listed")
    return parsed.join(matches.groupBy("row").agg(longest_match), "row", "left")


def _build_token_paths(page_tokens: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Collect each page's frequent tokens, rarest first, into `rest` with an empty `stem`, and merge identical paths."""
    with_frequency = join_skewed(
        page_tokens,
        frequent_tokens.select("token", col("pages").alias("frequency")),
        ["token"],
    )
    sorted_tokens = sort_array(collect_list(struct("frequency", "token")))[
        "token"
    ].alias("rest")
    per_page = with_frequency.groupBy("row", "pages", "support").agg(sorted_tokens)
    return _sum_pages_and_support(per_page, "rest").withColumn(
        "stem", array().cast("array<string>")
    )


def _extend_prefixes(paths: DataFrame) -> DataFrame:
    """Emit one row per token in `rest`, appending the token to `stem` and keeping only the tokens after it in `rest`."""
    exploded = paths.select("*", posexplode("rest").alias("place", "token"))
    suffix = F.slice("rest", col("place") + 2, size("rest"))
    return exploded.select(
        concat("stem", array("token")).alias("stem"),
        suffix.alias("rest"),
        "pages",
        "support",
    )


def _prune_redundant_itemsets(itemsets: DataFrame, frontier: DataFrame) -> DataFrame:
    """Keep an itemset only if every subset with one token removed is in `frontier` and matches more pages."""
    subsets = itemsets.withColumn(
        "part", explode(transform("stem", lambda token: array_remove("stem", token)))
    )
    matched_subsets = join_skewed(
        subsets,
        frontier.select(col("stem").alias("part"), col("pages").alias("wider")),
        ["part"],
    )
    subset_counts = (
        matched_subsets.filter("wider > pages").groupBy(*itemsets.columns).count()
    )
    return subset_counts.filter(col("count") == size("stem")).drop("count")


def _match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Join pages to their matching rules, using each rule's rarest token as the join key to limit the candidates."""
    candidates = join_skewed(pages.withColumn("key", explode("tokens")), rules, ["key"])
    return candidates.filter(size(array_except("antecedent", "tokens")) == 0)


def _sum_pages_and_support(df: DataFrame, *group_columns: str) -> DataFrame:
    return df.groupBy(*group_columns).agg(
        F.sum("pages").alias("pages"), F.sum("support").alias("support")
    )


def _tokens() -> Column:
    """Return the distinct tokens of a URL, each prefixed with the name of its URL component."""

    def prefixed_tokens(component: str, group_index: int) -> Column:
        return transform(
            terms(_part(group_index)), lambda token: concat(lit(f"{component}:"), token)
        )

    return array_distinct(
        concat(
            prefixed_tokens("host", 1),
            prefixed_tokens("path", 2),
            prefixed_tokens("query", 3),
        )
    )


def _part(group_index: int) -> Column:
    return regexp_extract(null_to_empty_string("url"), _URL_PARTS_PATTERN, group_index)


def _count_host_labels(host_column: str) -> Column:
    return size(split(host_column, r"\."))
