"""Allow or block pages by URL, using explicit rules with a boosted-tree model as the fallback.

Parsing, feature extraction, training and scoring all use built-in SQL functions. The model uses
lexical features (length, depth, digits, entropy, parameters) and target-encoded categorical
features: host suffixes, the first path segment and the file extension.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from strayhit.llm.boosting import BoostedTrees, BoostingParams, fit_table
from strayhit.llm.columns import column, clean_text_column
from strayhit.operators.frames import aggregate, with_columns
from strayhit.operators.joins import lookup_join
from strayhit.storage import Measured, checkpoint, checkpoint_with_metrics

ALLOW, BLOCK = "allow", "block"
DEFAULT_BOOSTING_PARAMS = BoostingParams(n_trees=8, depth=3, learning_rate=0.7)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CHAR_FREQUENCIES_EXPR = (
    "transform(array_distinct(regexp_extract_all(url, '(?s).', 0)),"
    " c -> 1 - length(replace(url, c)) / length(url))"
)
_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[.]')",
    "host_hyphens": "regexp_count(host, '-')",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "path_length": "length(path)",
    "path_depth": "regexp_count(path, '/[^/]')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "entropy": f"aggregate({_CHAR_FREQUENCIES_EXPR}, 0D, (bits, share) -> bits - share * log2(share))",
    "n_parameters": "regexp_count(query, '[^&]+')",
    "n_escapes": "regexp_count(url, '%[0-9A-Fa-f]{2}')",
}
# URL components that are encoded by their frequency and block rate in the training data.
_CATEGORICAL_FEATURES = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "site": "host",
    "section": "regexp_extract(path, '^/([^/]*+)/', 1)",
    "extension": "regexp_extract(path, '[.]([^./]*+)$', 1)",
}
FEATURES = (
    *_LEXICAL_FEATURES,
    *(
        f"{feature}_{statistic}"
        for feature in _CATEGORICAL_FEATURES
        for statistic in ("block_rate", "count")
    ),
)
_NUM_FOLDS = 5
_PRIOR_WEIGHT = 10


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on a lowercase host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")

    @property
    def name(self) -> str:
        """The rule name shown in the output."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and the target-encoding statistics they were trained with."""

    trees: BoostedTrees
    statistics: Measured
    block_rate: float

    @staticmethod
    def fit(
        labelled_df: DataFrame, params: BoostingParams = DEFAULT_BOOSTING_PARAMS
    ) -> "UrlModel":
        """Train on the `url` and `blocked` columns, skipping rows with a null label.

        Training uses out-of-fold block rates. Otherwise each URL's own label would leak into its
        features, and the trees would overfit to rare suffixes.
        """
        urls = _split(labelled_df.where("blocked IS NOT NULL"), "blocked", "url")
        fold_expr = f"pmod(xxhash64(url), {_NUM_FOLDS}) AS fold"
        features_df = _extract_url_features(urls).selectExpr(
            "id AS blocked", fold_expr, *_CATEGORICAL_FEATURES, *_LEXICAL_FEATURES
        )
        examples = checkpoint_with_metrics(
            features_df, "coalesce(avg(int(blocked)), 0) AS block_rate"
        )
        map_args = ", ".join(
            f"'{feature}', {feature}" for feature in _CATEGORICAL_FEATURES
        )
        fold_counts_df = aggregate(
            examples.frame.selectExpr(
                "*", f"explode(map({map_args})) AS (trait, value)"
            ),
            ["trait", "value", "fold"],
            "count(*) AS n",
            "count_if(blocked) AS k",
        )
        total_exprs = (
            f"sum({name}) OVER (PARTITION BY trait, value) AS all_{name}"
            for name in "nk"
        )
        fold_stats = checkpoint_with_metrics(
            fold_counts_df.selectExpr("*", *total_exprs)
        )

        block_rate = examples.metrics["block_rate"]
        out_of_fold_stats = fold_stats.select(
            "trait", "value", "fold", "all_n", "all_n - n AS n", "all_k - k AS k"
        )
        train_df = checkpoint(
            _with_target_encoding(
                examples.frame, out_of_fold_stats, ["fold"], block_rate
            )
        )
        global_stats_df = fold_stats.frame.selectExpr(
            "trait", "value", "all_n", "all_n AS n", "all_k AS k"
        )
        trees = fit_table(train_df, FEATURES, "blocked", params)
        return UrlModel(
            trees, checkpoint_with_metrics(global_stats_df.distinct()), block_rate
        )

    def score(self, urls: DataFrame) -> DataFrame:
        """Add `block_probability` to parsed URLs. A model trained on no labels predicts 0.5."""
        features_df = _with_target_encoding(
            _extract_url_features(urls), self.statistics, [], self.block_rate
        )
        probability_expr = f"1 / (1 + exp(-({self.trees.log_odds_sql(FEATURES)})))"
        return features_df.selectExpr(
            *urls.columns, f"{probability_expr} AS block_probability"
        )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    threshold: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's id, `host`, `path`, `rule`, `verdict` and `block_probability`.

    The host follows the first `://` and is ASCII-lowercased; the path runs from the host to `?` or
    `#`. The longest matching rule wins, with ties broken by list order. Rules are compiled into a
    single expression, which scales to a few hundred. If no rule matches, a URL is blocked only if
    its probability exceeds `threshold`.

    A URL that is null, empty or missing `://` gets an empty host and path and is classified by the
    model. URLs are never truncated. Rows are processed independently, so duplicates and null ids
    are allowed. Other columns are ignored, and empty input produces empty output.
    """
    scored_df = model.score(_split(pages, id_col, url_col)).withColumn(
        "rule", _match_longest_rule(rules)
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored_df.select(
        col("id").alias(id_col),
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", model_verdict).alias("verdict"),
        "block_probability",
    )


def label_by_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Return training rows of `url` and `blocked`. The label is null if no rule matches."""
    is_blocked = _match_longest_rule(rules)["verdict"] == BLOCK
    return _split(pages, url_col, url_col).select("url", is_blocked.alias("blocked"))


def _split(pages: DataFrame, id_col: str, url_col: str) -> DataFrame:
    host, path, query = (
        f"regexp_extract(url, r'{_URL_PARTS_PATTERN}', {group})" for group in (1, 2, 3)
    )
    urls = pages.select(
        column(id_col).alias("id"), clean_text_column(url_col).alias("url")
    )
    lower_host = (
        f"translate({host}, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"
    )
    return with_columns(urls, host=lower_host, path=path, query=query)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _extract_url_features(urls: DataFrame) -> DataFrame:
    return with_columns(urls, **_LEXICAL_FEATURES, **_CATEGORICAL_FEATURES)


def _with_target_encoding(
    urls: DataFrame,
    statistics: Measured,
    extra_join_keys: Sequence[str],
    block_rate: float,
) -> DataFrame:
    """Add count and block-rate features for each categorical feature.

    The rate is `k` blocked out of `n` labelled URLs, smoothed so that rare values stay close to
    the global `block_rate`.
    """
    rate_expr = f"(coalesce(k, 0) + {_PRIOR_WEIGHT * block_rate}D) / (coalesce(n, 0) + {_PRIOR_WEIGHT})"
    encoded_df = urls
    for feature in _CATEGORICAL_FEATURES:
        columns = (f"value AS {feature}", *extra_join_keys, "all_n", "n", "k")
        feature_stats = statistics.where(f"trait = '{feature}'").select(*columns)
        joined_df = lookup_join(
            encoded_df, feature_stats, [feature, *extra_join_keys], "left", hot_in=urls
        )
        encoded_df = joined_df.selectExpr(
            *encoded_df.columns,
            f"{rate_expr} AS {feature}_block_rate",
            f"coalesce(all_n, 0) AS {feature}_count",
        )
    return encoded_df
