"""Filter URLs by host and path rules, falling back to a likelihood ratio. Uses only Spark SQL.

Two character-level, variable-order Markov models are fitted, one on accepted URLs and one on
rejected URLs. A URL's score is its log-likelihood ratio per character, calibrated on held-out URLs.
The models are stored in a DataFrame so they scale with the data; each distinct n-gram is scored once.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    inline,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from rare_events.llm.calibration import Calibration, fit_calibration
from rare_events.llm.groups import look_up
from rare_events.llm.text import column, lower_ascii
from rare_events.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_CLASSES = ("accepted", "rejected")
_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
_CALIBRATION_MODULUS = 5
_NEIGHBOURHOOD_BITS = 14
# Log-ratios are summed as fixed-point integers, so the result does not depend on row order.
_FIXED_POINT_SCALE = 10**9


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class UrlModel(NamedTuple):
    """Next-character counts per class for each context of up to `order` characters."""

    contexts: DataFrame
    order: int
    calibration: Calibration


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    min_probability: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `log_ratio` and `probability` per row.

    The longest matching rule applies, with ties broken by list order. If no rule matches, a URL is
    allowed when its acceptance probability is at least `min_probability`. If `model` is not given,
    one is fitted on the URLs that match a rule. Intended for at most a few hundred rules.

    A URL that is null or has no `://` gets an empty host and path and is classified by the model,
    with null treated as an empty string. Long URLs are not truncated. Every row is returned,
    including duplicates and rows with a null id. Other columns are ignored, so their names cannot
    collide.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is '{ALLOW}' or '{BLOCK}'.")
    url = coalesce(column(url_col), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_df = pages_df.select(
        monotonically_increasing_id().alias("row"),
        column(id_col).alias("page_id"),
        url.alias("url"),
        lower_ascii(host).alias("host"),
        path.alias("path"),
    )
    urls_df = materialize(parsed_df.withColumn("rule", _longest_matching_rule(rules)))
    if model is None:
        model = fit_url_model(
            urls_df.withColumn("accepted", col("rule.verdict") == ALLOW)
        )

    log_odds = model.calibration.slope * col("log_ratio") + model.calibration.intercept
    probability = 1 / (1 + exp(-log_odds))
    model_verdict = when(probability >= min_probability, ALLOW).otherwise(BLOCK)
    return urls_df.join(
        compute_log_ratios(urls_df, model.contexts, model.order), "row"
    ).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", model_verdict).alias("verdict"),
        "log_ratio",
        probability.alias("probability"),
    )


def fit_url_model(
    examples_df: DataFrame, order: int = 4, min_count: int = 3
) -> UrlModel:
    """Fit a model on the rows where both `url` and `accepted` are non-null.

    One fifth of the URLs, selected by hash, are held out for calibration. If the holdout set lacks
    a class, every URL gets the holdout's smoothed acceptance rate, which is 0.5 when the holdout
    is empty.
    """
    labelled_df = examples_df.select("url", "accepted").dropna()
    is_holdout = pmod(xxhash64("url"), _CALIBRATION_MODULUS) == 0
    contexts_df = materialize(
        count_contexts(labelled_df.filter(~is_holdout), order, min_count)
    )
    holdout_df = materialize(
        labelled_df.filter(is_holdout).withColumn("row", monotonically_increasing_id())
    )
    # Smoothing bounds the ratio, so this histogram has a bounded number of rows.
    histogram_df = (
        holdout_df.join(compute_log_ratios(holdout_df, contexts_df, order), "row")
        .groupBy(F.round("log_ratio", 2), "accepted")
        .count()
    )
    scores, labels, counts = list(zip(*sorted(histogram_df.collect()))) or ((), (), ())
    return UrlModel(contexts_df, order, fit_calibration(scores, labels, counts))


def count_contexts(labelled_df: DataFrame, order: int, min_count: int) -> DataFrame:
    """Count next characters per `context` and class: `total`, distinct (`kinds`) and `counts`.

    Contexts seen fewer than `min_count` times are pruned, which makes the model variable-order.
    """

    def class_stats(name: str) -> Column:
        is_seen = col(name) > 0
        counts = map_from_entries(collect_list(when(is_seen, struct("symbol", name))))
        return struct(
            F.sum(name).alias("total"),
            count_if(is_seen).alias("kinds"),
            counts.alias("counts"),
        ).alias(name)

    accepted = col("accepted")
    return (
        labelled_df.select(accepted, _explode_ngrams(order))
        .groupBy("ngram")
        .agg(
            count_if(accepted).alias("accepted"), count_if(~accepted).alias("rejected")
        )
        .select(*_CLASSES, _explode_contexts(order))
        .groupBy("context", "symbol")
        .agg(*(F.sum(name).alias(name) for name in _CLASSES))
        .groupBy("context")
        .agg(*map(class_stats, _CLASSES))
        .filter(col("accepted.total") + col("rejected.total") >= min_count)
    )


def compute_log_ratios(
    urls_df: DataFrame, contexts_df: DataFrame, order: int
) -> DataFrame:
    """Return the mean `log_ratio` over the characters and end marker of `url`, per unique `row`."""
    ngrams_df = urls_df.select("row", _explode_ngrams(order))
    distinct_df = materialize(ngrams_df.select("ngram").distinct())
    counts_df = look_up(
        distinct_df.select("ngram", _explode_contexts(order)),
        contexts_df,
        "context",
        "ngram",
    )
    log_ratio = log(
        _smoothed_probability("accepted") / _smoothed_probability("rejected")
    )
    ratios_df = counts_df.groupBy("ngram").agg(
        F.round(log_ratio * _FIXED_POINT_SCALE).cast("long").alias("parts")
    )
    # Adjacent rows share a salt, so each task looks up a frequent n-gram only a few times.
    salt = shiftright("row", _NEIGHBOURHOOD_BITS)
    return (
        look_up(ngrams_df, materialize(ratios_df), "ngram", salt)
        .groupBy("row")
        .agg((F.sum("parts") / F.count("*") / _FIXED_POINT_SCALE).alias("log_ratio"))
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null if none matches."""
    match_expr = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        host_matches = concat(lit("."), "host").endswith("." + rule.host.lower())
        outcome = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        match_expr = match_expr.when(
            host_matches & col("path").startswith(rule.path), outcome
        )
    return match_expr


def _explode_ngrams(order: int) -> Column:
    """Explode `url` into one `ngram` of length `order + 1` per character and the end marker."""
    padded = concat(lit(_START * order), lower_ascii(col("url")), lit(_END))
    ngram_pattern = lit(f"(?s)(?=(.{{{order + 1}}})).")
    return explode(regexp_extract_all(padded, ngram_pattern)).alias("ngram")


def _explode_contexts(order: int) -> Column:
    """Explode `ngram` into one row per `context` length, each with the next `symbol`."""
    symbol = substring("ngram", order + 1, 1).alias("symbol")
    contexts = (
        substring("ngram", order + 1 - length, length) for length in range(order + 1)
    )
    return inline(
        array(*(struct(context.alias("context"), symbol) for context in contexts))
    )


def _smoothed_probability(class_name: str) -> Column:
    """Aggregate an n-gram's contexts, shortest first, using Witten-Bell interpolation."""
    stats = col(class_name)
    count = zeroifnull(try_element_at(stats["counts"], "symbol")).alias("count")
    context_counts = struct(
        F.length("context"),
        count,
        stats["total"].alias("total"),
        stats["kinds"].alias("kinds"),
    )
    return aggregate(
        sort_array(collect_list(when(stats["total"] > 0, context_counts))),
        lit(_UNSEEN_PROBABILITY),
        lambda acc, x: (x["count"] + x["kinds"] * acc) / (x["total"] + x["kinds"]),
    )
