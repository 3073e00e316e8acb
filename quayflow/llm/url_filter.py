"""Classify URLs using allowlist/blocklist rules and association rules mined from labeled examples.

A mined rule is a set of URL tokens whose co-occurrence predicts a blocked page. FP-growth generates
candidates from the blocked examples, which are then filtered by support and confidence over all
examples. Rules are joined to URLs through an inverted index keyed on each rule's rarest token.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.llm.corpus import null_to_empty, get_shuffle_partitions
from quayflow.operators.joins import join_dimension
from quayflow.operators.reports import union_by_name
from quayflow.runtime import cached, materialize

_RULE_SCHEMA = "tokens array<string>, rarest string, support long, confidence double"
# DNS limit on the number of labels in a domain name, so no listed host can exceed it.
_MAX_LABELS = 127


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def tokenize_url(url: Column) -> Column:
    """Return the sorted, distinct host, path and query tokens, each prefixed with its component.

    Numbers outside the host are normalized to 0, since page numbers and ids do not generalize.
    """

    def extract_tokens(component: str, text: Column) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    query = F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1)
    path, query = (
        F.regexp_replace(part, "[0-9]+", "0") for part in (extract_path(url), query)
    )
    tokens = (
        extract_tokens("host", extract_host(url)),
        extract_tokens("path", path),
        extract_tokens("query", query),
    )
    return F.sort_array(F.array_distinct(F.concat(*tokens)))


def mine_rules(
    examples: DataFrame,
    min_support: float = 0.001,
    min_examples: int = 5,
    min_confidence: float = 0.7,
    max_tokens: int = 3,
    basket_tokens: int = 12,
) -> DataFrame:
    """Mine block rules from ``examples``, which have a ``url`` and a ``blocked`` label.

    A rule has at most ``max_tokens`` ``tokens``. Its ``support``, the number of blocked examples
    containing them all, is at least ``min_examples`` and the fraction ``min_support`` of all
    examples. Its ``confidence`` is the fraction of matching examples that are blocked. A rule is
    pruned if a proper subset is also a rule. Null labels are ignored, and duplicate examples count.

    FP-growth enumerates all frequent subsets of a URL, which is too expensive beyond
    ``basket_tokens`` frequent tokens. Itemsets in such URLs are generated level-wise instead, so
    that setting only shifts work between the two algorithms and never changes the rules.
    """
    baskets = materialize(
        examples.select(
            tokenize_url(null_to_empty("url")).alias("has"),
            F.col("blocked").cast("boolean"),
        )
        .dropna()
        .groupBy("has")
        .agg(F.count_if("blocked").alias("blocked"), F.count("*").alias("seen"))
        .withColumn("basket", F.monotonically_increasing_id())
    )
    n_blocked, n_examples = baskets.agg(F.sum("blocked"), F.sum("seen")).first()
    min_count = max(math.ceil(min_support * (n_examples or 0)), min_examples, 1)
    if (n_blocked or 0) < min_count:
        return materialize(
            examples.sparkSession.createDataFrame([], _RULE_SCHEMA).limit(0)
        )

    exploded_df = baskets.select(
        "basket", "blocked", "seen", F.explode("has").alias("token")
    )
    frequent = _filter_by_support(exploded_df, ["token"], min_count)
    blocked_baskets = materialize(
        join_dimension(exploded_df.where("blocked > 0"), frequent, ["token"], "inner")
        .groupBy("basket", "blocked")
        .agg(F.sort_array(F.collect_list("token")).alias("has"))
    )
    measure = partial(_measure_itemsets, baskets, frequent, min_count)
    is_long = F.size("has") > basket_tokens
    is_rule = F.col("confidence") >= min_confidence
    short_baskets = blocked_baskets.withColumn(
        "items", F.when(is_long, F.array()).otherwise(F.col("has"))
    )
    itemsets = [
        measure(
            _mine_frequent_itemsets(
                short_baskets, (min_count - 0.5) / n_blocked, max_tokens
            )
        )
    ]
    long_baskets = blocked_baskets.where(is_long).select("has")
    if not long_baskets.isEmpty():
        itemsets += _grow_itemsets(
            long_baskets.distinct(), frequent, measure, is_rule, max_tokens
        )
    rules = materialize(
        union_by_name(itemsets).where(is_rule).drop("frequency").distinct()
    )
    redundant_rules = _match_rules(rules.selectExpr("tokens AS has"), rules).where(
        "has != tokens"
    )
    return materialize(
        rules.join(redundant_rules.selectExpr("has AS tokens"), "tokens", "left_anti")
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Assign each page the ``verdict`` of its longest listed rule, falling back to mined rules.

    A listed rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path
    is a prefix of the URL's path. Ties on length prefer the longer host, and then ``block``.
    If no listed rule matches, a URL is blocked if a mined rule matches and allowed otherwise.

    Returns per row ``page_id``, ``host``, ``path``, the listed ``rule``, ``verdict``, and the
    highest-confidence ``mined_rule`` with its ``confidence``. A null URL or one without ``://`` has
    an empty host and path, and is allowed.
    """
    url = null_to_empty("url")
    parsed_df = materialize(
        pages.select(
            F.monotonically_increasing_id().alias("serial"),
            "page_id",
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            tokenize_url(url).alias("has"),
        )
    )
    mined_matches = (
        _match_rules(parsed_df.select("serial", "has"), mined_rules)
        .groupBy("serial")
        .agg(F.max(F.struct("confidence", "tokens")).alias("mined"))
    )
    fallback_verdict = F.when(F.isnotnull("mined"), "block").otherwise("allow")
    return (
        parsed_df.join(
            _match_longest_listed_rule(parsed_df, listed_rules), "serial", "left"
        )
        .join(mined_matches, "serial", "left")
        .select(
            "page_id",
            "host",
            "path",
            "listed.rule",
            F.coalesce("listed.verdict", fallback_verdict).alias("verdict"),
            F.array_join("mined.tokens", " & ").alias("mined_rule"),
            "mined.confidence",
        )
    )


def _mine_frequent_itemsets(
    blocked_baskets: DataFrame, min_support: float, max_tokens: int
) -> DataFrame:
    """Run FP-growth on one transaction per blocked example.

    High-count baskets are split across partitions before being exploded, to avoid skew.
    """
    batch_size = 10_000
    transactions = (
        blocked_baskets.selectExpr(
            "*", f"explode(sequence(0, blocked - 1, {batch_size})) AS done"
        )
        .repartition("basket", "done")
        .selectExpr(
            f"explode(array_repeat(items, int(least(blocked - done, {batch_size})))) AS items"
        )
    )
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=get_shuffle_partitions(blocked_baskets)
    )
    with cached(transactions):
        itemsets = fp_growth.fit(transactions).freqItemsets.where(
            F.size("items") <= max_tokens
        )
        return materialize(itemsets.select(F.sort_array("items").alias("tokens")))


def _grow_itemsets(
    baskets: DataFrame,
    frequent: DataFrame,
    measure: Callable[[DataFrame], DataFrame],
    is_rule: Column,
    max_tokens: int,
) -> Iterator[DataFrame]:
    """Yield the candidate itemsets in ``baskets`` with their metrics, one itemset size at a time.

    A rule is not extended, since its supersets are redundant. An itemset is also pruned if its
    last token does not reduce its frequency: any rule containing it would hold without that token.
    """
    level = frequent.withColumn("tokens", F.array("token")).withColumnRenamed(
        "token", "rarest"
    )
    yield level
    for _ in range(1, max_tokens):
        candidates = materialize(
            _match_rules(baskets, level.where(~is_rule))
            .select("tokens", "frequency", F.explode("has").alias("next"))
            .where("next > array_max(tokens)")
            .selectExpr("array_append(tokens, next) AS tokens", "frequency AS before")
            .distinct()
        )
        selective_itemsets = (
            measure(candidates).join(candidates, "tokens").where("frequency < before")
        )
        level = materialize(selective_itemsets.drop("before"))
        yield level


def _measure_itemsets(
    baskets: DataFrame, frequent: DataFrame, least: int, itemsets: DataFrame
) -> DataFrame:
    matches = _match_rules(baskets, _index_by_rarest_token(itemsets, frequent))
    return _filter_by_support(matches, ["tokens", "rarest"], least)


def _filter_by_support(baskets: DataFrame, keys: list[str], least: int) -> DataFrame:
    """Compute metrics by ``keys`` over all examples, keeping groups with ``support >= least``."""
    metrics = baskets.groupBy(*keys).agg(
        F.sum("blocked").alias("support"),
        (F.sum("blocked") / F.sum("seen")).alias("confidence"),
        F.sum("seen").alias("frequency"),
    )
    return materialize(metrics.where(F.col("support") >= least))


def _index_by_rarest_token(itemsets: DataFrame, frequent: DataFrame) -> DataFrame:
    exploded_df = itemsets.select("tokens", F.explode("tokens").alias("token"))
    return materialize(
        join_dimension(exploded_df, frequent, ["token"], "inner")
        .groupBy("tokens")
        .agg(F.min(F.struct("frequency", "token"))["token"].alias("rarest"))
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are a subset of its ``has`` column."""
    probes = df.withColumn("rarest", F.explode("has"))
    candidates = join_dimension(probes, rules, ["rarest"], "inner")
    return candidates.where(F.size(F.array_except("tokens", "has")) == 0)


def _match_longest_listed_rule(df: DataFrame, listed_rules: DataFrame) -> DataFrame:
    rules = materialize(
        listed_rules.select(
            F.lower("host").alias("domain"),
            null_to_empty("path").alias("prefix"),
            "verdict",
        )
        .where("domain != '' AND verdict IS NOT NULL")
        .distinct()
    )
    labels = F.col("labels")
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(_MAX_LABELS)))
    domains = F.transform(
        depths, lambda depth: F.array_join(F.slice(labels, -depth, depth), ".")
    )
    probes = df.withColumn("labels", F.split("host", r"\.")).select(
        "serial", "path", F.explode(domains).alias("domain")
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.length("domain"), "verdict", rule.alias("rule")
    )
    return (
        join_dimension(probes, rules, ["domain"], "inner")
        .where(F.startswith("path", "prefix"))
        .groupBy("serial")
        .agg(F.max(precedence).alias("listed"))
    )
