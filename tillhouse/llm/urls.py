"""URL filtering with a curated allow/block list and association rules, using only DataFrame operations.

FP-growth generates candidate itemsets from the tokens of blocked URLs. Their support and confidence
are then computed over all labelled URLs, weak and redundant rules are pruned, and the rest are matched
through an inverted index keyed on each rule's rarest token.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tables import checkpoint_to_parquet
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup_join

ALLOW, BLOCK = "allow", "block"
# A config is rejected if it could yield more rules than this even when every URL fits in one basket.
MAX_RULES = 500_000


class ListRule(NamedTuple):
    """An allow/block rule for URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds that a token itemset must meet to become a blocking rule.

    A rule has at most ``max_rule_tokens`` tokens and occurs in at least ``min_support`` (a fraction) and
    ``min_count`` of the blocked URLs. At least ``min_confidence`` of the labelled URLs it matches are blocked.
    FP-growth enumerates every subset of a frequent basket, so a URL with more than ``basket_tokens`` tokens
    is split into overlapping baskets of at most that size. Splitting does not affect the resulting rules.
    """

    min_support: float = 0.002
    min_count: int = 3
    min_confidence: float = 0.95
    max_rule_tokens: int = 3
    basket_tokens: int = 10

    def __post_init__(self) -> None:
        if not 1 <= self.max_rule_tokens <= self.basket_tokens:
            raise ValueError(
                "A rule has at least one token, and must fit into a basket"
            )
        num_subsets = sum(
            math.comb(self.basket_tokens, size)
            for size in range(1, self.max_rule_tokens + 1)
        )
        if num_subsets > self.min_support * MAX_RULES:
            raise ValueError(
                f"These settings could yield over {MAX_RULES} rules; raise the support"
            )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path that follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct lowercase words, each prefixed with its URL part, such as ``host:shop``."""
    parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "query": F.regexp_extract(url, r"://[^?#]*([^#]*)", 1),
    }

    def tokenize_part(name: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(F.coalesce(parts[name], F.lit(""))), F.lit(r"\p{L}{1,64}"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.array_distinct(F.concat(*map(tokenize_part, parts)))


def listed(host: Column, path: Column, rules: Sequence[ListRule]) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, or null. Block rules win ties."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A verdict is {ALLOW} or {BLOCK}")
    cases = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    )
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))


def assign_weak_labels(
    pages: DataFrame, rules: Sequence[ListRule], host_words: Sequence[str]
) -> DataFrame:
    """Heuristically label each ``url`` as ``blocked`` or not by the list rules, falling back to host keywords."""
    url_parts = pages.select(
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    has_host_word = F.arrays_overlap(
        F.split("host", r"\P{L}+"), F.lit(list(host_words)).cast("array<string>")
    )
    blocked_by_list = listed(F.col("host"), F.col("path"), rules)["verdict"] == BLOCK
    return url_parts.select(
        "url", F.coalesce(blocked_by_list, has_host_word).alias("blocked")
    )


def mine_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine blocking rules from rows with a ``url`` and a ``blocked`` label.

    Each rule has sorted ``tokens``, its rarest token as ``anchor``, its blocked URL count as ``support``, and
    a ``confidence``. No rule is a superset of another. URLs are deduplicated per label; rows with a null
    URL or label are ignored, as are other columns. The result is empty if there are no blocked URLs.
    """
    urls = (
        labelled_urls.select("url", F.col("blocked").cast("boolean"))
        .dropna()
        .distinct()
    )
    urls = checkpoint_to_parquet(
        urls.withColumn("present", F.array_sort(tokenize_url(F.col("url")))), "labelled"
    )
    baskets = checkpoint_to_parquet(
        urls.groupBy("present", "blocked").agg(F.count("*").alias("urls")), "baskets"
    )
    blocked_count = urls.filter("blocked").count()
    min_support_count = max(
        config.min_count, math.ceil(config.min_support * blocked_count), 1
    )
    support = F.sum(F.when(F.col("blocked"), F.col("urls")).otherwise(0))
    metrics = (support.alias("support"), (support / F.sum("urls")).alias("confidence"))

    occurrences = baskets.withColumn("token", F.explode("present"))
    token_stats = occurrences.groupBy("token").agg(
        *metrics, F.sum("urls").alias("seen")
    )
    token_stats = checkpoint_to_parquet(
        token_stats.filter(F.col("support") >= min_support_count), "url-tokens"
    )
    itemsets = _mine_candidate_itemsets(
        urls, occurrences.filter("blocked"), token_stats, min_support_count, config
    )
    itemset_tokens = lookup_join(
        itemsets.withColumn("token", F.explode("tokens")), token_stats, "token"
    )
    candidates = itemset_tokens.groupBy("tokens").agg(
        F.min_by("token", F.struct("seen", "token")).alias("anchor")
    )

    scored_rules = (
        _join_matching_rules(baskets, checkpoint_to_parquet(candidates, "candidates"))
        .groupBy("tokens", "anchor")
        .agg(*metrics)
    )
    meets_thresholds = (F.col("support") >= min_support_count) & (
        F.col("confidence") >= config.min_confidence
    )
    strong_rules = checkpoint_to_parquet(
        scored_rules.filter(meets_thresholds), "strong-rules"
    )
    redundant_rules = _join_matching_rules(
        strong_rules.select(F.col("tokens").alias("present")), strong_rules
    ).filter("present <> tokens")
    return checkpoint_to_parquet(
        strong_rules.join(
            redundant_rules.select(F.col("present").alias("tokens")), "tokens", "anti"
        ),
        "url-rules",
    )


def _mine_candidate_itemsets(
    urls: DataFrame,
    occurrences: DataFrame,
    token_stats: DataFrame,
    min_support_count: int,
    config: RuleMiningConfig,
) -> DataFrame:
    """Run FP-growth and return rule-sized itemsets as sorted ``tokens``, a superset of all possible rules.

    A token that is a rule by itself would make any larger rule redundant, so it gets a single-item basket.
    """
    scored_tokens = lookup_join(
        occurrences.select("present", "token"),
        token_stats.select("token", "confidence"),
        "token",
    )
    is_rule = F.col("confidence") >= config.min_confidence
    singletons = scored_tokens.filter(is_rule).select(
        "present", F.array("token").alias("items")
    )
    other_baskets = (
        scored_tokens.filter(~is_rule)
        .groupBy("present")
        .agg(F.sort_array(F.collect_list("token")).alias("items"))
    )
    within_limit = F.size("items") <= config.basket_tokens
    baskets = union_all(
        [
            singletons,
            other_baskets.filter(within_limit),
            _split_long_baskets(other_baskets.filter(~within_limit), config),
        ]
    )
    transactions = checkpoint_to_parquet(
        lookup_join(
            urls.filter("blocked"), checkpoint_to_parquet(baskets, "items"), "present"
        ).select("items"),
        "blocked",
    )
    num_transactions = transactions.count()
    if num_transactions < min_support_count:
        return transactions.limit(0).toDF("tokens")
    partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent_itemsets = (
        FPGrowth(
            minSupport=(min_support_count - 0.5) / num_transactions,
            numPartitions=partitions,
        )
        .fit(transactions)
        .freqItemsets
    )
    candidates = frequent_itemsets.filter(F.size("items") <= config.max_rule_tokens)
    return checkpoint_to_parquet(
        candidates.select(F.array_sort("items").alias("tokens")), "combinations"
    )


def _split_long_baskets(baskets: DataFrame, config: RuleMiningConfig) -> DataFrame:
    """Split long ``items`` arrays into sub-baskets so that every rule-sized itemset is contained in at least one.

    Each array is split into chunks, and each sub-basket is a combination of ``max_rule_tokens`` chunks.
    Sub-baskets overlap, so they can overestimate an itemset's support but never underestimate it.
    """
    chunk_size = config.basket_tokens // config.max_rule_tokens
    num_chunks = F.ceil(F.size("items") / chunk_size).cast("int")
    sub_baskets = baskets.withColumns(
        {"run": F.lit(-1), "piece": F.slice("items", 1, 0)}
    )
    for remaining in range(config.max_rule_tokens, 0, -1):
        exploded = sub_baskets.withColumn(
            "run", F.explode(F.sequence(F.col("run") + 1, num_chunks - remaining))
        )
        sub_baskets = exploded.withColumn(
            "piece",
            F.concat(
                "piece", F.slice("items", F.col("run") * chunk_size + 1, chunk_size)
            ),
        )
    return sub_baskets.select("present", F.col("piece").alias("items"))


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are all in ``present``, using the anchor token as the join key."""
    exploded = df.withColumn("anchor", F.explode("present"))
    return lookup_join(exploded, rules, "anchor").filter(
        F.size(F.array_except("tokens", "present")) == 0
    )


def filter_urls(
    pages: DataFrame, list_rules: Sequence[ListRule], mined_rules: DataFrame
) -> DataFrame:
    """Return each row's ``page_id``, URL ``host`` and ``path``, matching list ``rule`` and ``verdict``.

    List rules take precedence. Otherwise a URL is blocked if it matches a rule from ``mine_rules``; the best
    match is returned as ``mined_rule`` with its ``confidence``, with ties broken by support and then by name.
    A ``url`` that is null or has no ``://`` has an empty host and path, and is allowed. Duplicate rows and
    null ids are preserved, other columns are ignored, and empty input produces no rows.
    """
    url = F.col("url")
    parsed = pages.select(
        "page_id",
        "url",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    parsed = parsed.withColumn(
        "listed", listed(F.col("host"), F.col("path"), list_rules)
    )
    unlisted = parsed.filter("listed IS NULL").select(
        "url", tokenize_url(url).alias("present")
    )
    ranking = F.struct(
        "confidence", "support", F.array_join("tokens", " ").alias("name")
    )
    best_matches = checkpoint_to_parquet(
        _join_matching_rules(unlisted, mined_rules)
        .groupBy("url")
        .agg(F.max(ranking).alias("best")),
        "url-matches",
    )
    return lookup_join(parsed, best_matches, "url", "left", like=pages).select(
        "page_id",
        "host",
        "path",
        F.col("listed.rule").alias("rule"),
        F.coalesce(
            "listed.verdict", F.when(F.col("best").isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        F.col("best.name").alias("mined_rule"),
        F.col("best.confidence").alias("confidence"),
    )
