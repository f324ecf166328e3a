"""Allow or block URLs by rule, falling back to character-level models when no rule matches.

URLs labelled by the rules train two variable-order Markov models with Witten-Bell smoothing, one
for allowed and one for blocked URLs. A URL's ``log_ratio`` is its mean per-character log-likelihood
ratio under the two models. A fifth of the labelled URLs is held out of the counts and used to
calibrate that ratio as a probability. Only built-in Spark functions are used.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.text import ascii_lower
from shoptally.llm.columns import sanitize_text
from shoptally.operators.skew import LookupTable
from shoptally.sources.storage import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
# Keeps the calibration finite when the ratios within a class have zero variance.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` per row of ``pages`` (``page_id, url``).

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``.
    Both are empty for a null URL or one without ``://``. The longest matching rule applies, and
    block rules win ties. If none matches, ``rule`` is null and the URL is blocked when its
    ``block_chance`` exceeds ``block_threshold``. Every row gets ``block_chance`` and ``log_ratio``.

    URLs are deduplicated for training, and all rows are returned regardless of their ids. Unless
    the calibration set contains both verdicts, ``block_chance`` is 0.5 for every row.
    """
    page_urls = pages.select("page_id", sanitize_text("url").alias("url"))
    is_held_out = F.pmod(F.xxhash64("url"), _CALIBRATION_FOLDS) == 0
    urls = _apply_rules(page_urls.select("url").distinct(), rules)
    urls = materialize_as_parquet(
        urls.select("url", "ruled", is_held_out.alias("is_held_out"))
    )

    ngrams = urls.withColumn("ngram", F.explode(_char_ngrams(F.col("url"), order)))
    ratios = LookupTable(_ngram_log_ratios(ngrams, order), ["ngram"])
    scored = materialize_as_parquet(
        ratios.join(ngrams).groupBy(urls.columns).agg(F.avg("ratio").alias("log_ratio"))
    )
    slope, intercept = _calibrate(scored.where("is_held_out"))

    block_probability = 1 / (1 + F.exp(-slope * F.col("log_ratio") - intercept))
    verdict = F.coalesce(
        "ruled", F.when(block_probability > block_threshold, BLOCK).otherwise(ALLOW)
    )
    classified = _apply_rules(
        LookupTable(scored.select("url", "log_ratio"), ["url"]).join(page_urls), rules
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "log_ratio",
        block_probability.alias("block_chance"),
    )


def _apply_rules(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its verdict (``ruled``)."""
    host, path = (
        F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = df.withColumns({"host": ascii_lower(host), "path": path})
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )

    def matches(rule):
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        return in_domain & F.col("path").startswith(rule.path)

    def get_first_match(field):
        values = (F.when(matches(rule), getattr(rule, field)) for rule in ranked_rules)
        return F.coalesce(*values, F.lit(None).cast("string"))

    return parsed.withColumns(
        {"rule": get_first_match("name"), "ruled": get_first_match("verdict")}
    )


def _char_ngrams(url: Column, order: int) -> Column:
    """Return the (``order`` + 1)-grams of the lowercased URL, padded with start and end markers."""
    padded = F.concat(F.lit(_START * order), ascii_lower(url), F.lit(_END))
    # Matching one character with a lookahead keeps this linear in the length of the URL.
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _ngram_log_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the blocked-to-allowed log-likelihood ``ratio`` of each n-gram's last character."""
    training_counts = (
        F.count_if(~F.col("is_held_out") & (F.col("ruled") == verdict)).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    )
    suffixes = materialize_as_parquet(
        ngrams.groupBy("ngram").agg(*training_counts)
    ).selectExpr(
        "*",
        f"explode(transform(sequence(1, {order + 1}), n -> right(ngram, n))) AS suffix",
    )
    counts = suffixes.groupBy("suffix").agg(
        *(F.sum(name).alias(name) for name in (ALLOW, BLOCK))
    )

    # A context has at most one row per character, so even frequent contexts have small partitions.
    context_window = Window.partitionBy(F.expr("left(suffix, length(suffix) - 1)"))
    terms = []
    for verdict in (ALLOW, BLOCK):
        distinct_chars = F.count_if(F.col(verdict) > 0).over(context_window)
        denominator = F.sum(verdict).over(context_window) + distinct_chars
        terms.append(
            F.coalesce(F.try_divide(verdict, denominator), F.lit(0.0)).alias(
                f"{verdict}_seen"
            )
        )
        terms.append(
            F.coalesce(F.try_divide(distinct_chars, denominator), F.lit(1.0)).alias(
                f"{verdict}_escape"
            )
        )
    estimates = counts.select("suffix", *terms)

    level = F.struct(
        F.length("suffix").alias("length"), *estimates.drop("suffix").columns
    )
    levels = LookupTable(estimates, ["suffix"]).join(suffixes.select("ngram", "suffix"))
    backoff_chains = levels.groupBy("ngram").agg(
        F.sort_array(F.collect_list(level)).alias("levels")
    )

    def probability(verdict):
        def interpolate(lower_order_prob, level):
            return (
                level[f"{verdict}_seen"] + level[f"{verdict}_escape"] * lower_order_prob
            )

        return F.aggregate("levels", F.lit(_UNSEEN_CHAR_PROBABILITY), interpolate)

    return backoff_chains.select(
        "ngram", F.log(probability(BLOCK) / probability(ALLOW)).alias("ratio")
    )


def _calibrate(scored: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept of the block log odds, assuming equal-variance normal ratios."""
    moments = (
        scored.dropna(subset="ruled")
        .groupBy("ruled")
        .agg(
            F.expr("count(*) AS urls"),
            F.expr("avg(log_ratio) AS mean"),
            F.expr("count(*) * var_pop(log_ratio) AS squares"),
        )
    )
    class_stats = {row.ruled: row for row in moments.collect()}
    if len(class_stats) < 2:
        return 0.0, 0.0
    allowed = class_stats[ALLOW]
    blocked = class_stats[BLOCK]
    variance = (allowed.squares + blocked.squares) / (allowed.urls + blocked.urls)
    slope = max(blocked.mean - allowed.mean, 0) / max(variance, _MIN_VARIANCE)
    return (
        slope,
        math.log(blocked.urls / allowed.urls)
        - slope * (allowed.mean + blocked.mean) / 2,
    )
