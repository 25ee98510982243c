"""URL filtering using explicit host and path rules, plus association rules mined from labelled URLs.

Explicit rules take precedence. For unmatched URLs, FP-growth finds token itemsets that are frequent
among blocked URLs, and those with high confidence become block rules. FP-growth would enumerate every
subset of a long URL's tokens, so long URLs are mined level-wise instead. Everything runs in the JVM.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    expr,
    get,
    least,
    left,
    length,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    xxhash64,
)

from cardloom.operators.joins import keyed_join
from cardloom.operators.sizing import shuffle_partitions
from cardloom.storage import stage, stage_with_count

# Captures the host, path and query after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Tokens start with a letter, which excludes numeric ids. Runs longer than 40 characters are split.
TOKEN_PATTERN = r"\p{L}[\p{L}\p{N}]{0,39}"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Settings for mining association rules from URL tokens.

    Attributes:
        min_support: The minimum fraction of blocked URLs that must contain an itemset.
        min_count: The minimum number of blocked URLs that must contain an itemset.
        min_confidence: The minimum blocked fraction among the labelled URLs that contain an itemset.
        basket_size: The largest basket passed to FP-growth, which limits its output to
            ``2 ** basket_size / min_support`` itemsets. Larger baskets are mined level-wise, without
            truncation. This only affects how the work is split, not the resulting rules.
    """

    min_support: float = 0.005
    min_count: int = 5
    min_confidence: float = 0.95
    basket_size: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_support <= 1
            or 2**self.basket_size / self.min_support > 1_000_000
        ):
            raise ValueError(
                "This support and basket size allow more than a million combinations."
            )


def filter_urls(
    pages: DataFrame,
    rule_list: DataFrame,
    labelled: DataFrame | None = None,
    config: RuleMiningConfig = RuleMiningConfig(),
) -> DataFrame:
    """Classify each page's ``url`` as allowed or blocked.

    Args:
        rule_list: ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host and
            all subdomains if its path is a prefix of the URL's path. The longest match wins; ties go
            to ``block``, then to the alphabetically last rule. Rules without a host or a valid verdict
            are ignored, and a null path is treated as empty.
        labelled: Training data with ``url`` and ``blocked``. Defaults to the pages matched by ``rule_list``.

    Returns one row per row of ``pages``, including null and duplicate ids: ``page_id``, ``host``
    (ASCII-lowercased), ``path``, ``rule`` (the matching rule's host and path), ``verdict`` and ``mined_rule``
    (the tokens that blocked an unlisted URL). A URL that is null or has no ``://`` gets an empty host and
    path and is allowed, as is any URL that matches no rule. Empty input produces no rows.
    """
    pages = stage(
        pages.select(
            "page_id", coalesce(col("url").cast("string"), lit("")).alias("url")
        ),
        "urls",
    )
    urls = stage(_apply_rule_list(pages.select("url").distinct(), rule_list), "listed")
    if labelled is None:
        labelled = urls.select("url", (col("verdict") == "block").alias("blocked"))
    unmatched_urls = urls.filter("rule IS NULL").select(
        "url", _url_tokens().alias("tokens")
    )
    best_rule = max_by(
        array_join("items", " "), struct("confidence", "support", "items")
    )
    mined_matches = (
        _match_rules(unmatched_urls, mine_rules(labelled, config))
        .groupBy("url")
        .agg(best_rule.alias("mined_rule"))
    )
    verdicts = urls.filter("rule IS NOT NULL").unionByName(
        mined_matches.withColumn("verdict", lit("block")), True
    )
    return keyed_join(pages, verdicts, "url").select(
        "page_id",
        _url_host().alias("host"),
        _url_path().alias("path"),
        "rule",
        coalesce("verdict", lit("allow")).alias("verdict"),
        "mined_rule",
    )


def mine_rules(
    labelled: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine the minimal token itemsets that predict ``blocked`` for a ``url``.

    Returns ``items`` (sorted tokens like ``host:casino``), ``anchor`` (the rarest item), ``support``
    and ``confidence``. Rows with nulls are dropped, and the rest are deduplicated.
    """
    examples = (
        labelled.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    examples = examples.groupBy(_url_tokens().alias("tokens")).agg(
        count_if("blocked").alias("blocked"), count("*").alias("urls")
    )
    examples = stage(examples, "examples")
    total_blocked = examples.agg(F.sum("blocked")).first()[0] or 0
    min_count = max(1, config.min_count, math.ceil(config.min_support * total_blocked))
    confidence = col("blocked") / col("urls")
    is_confident = confidence >= config.min_confidence

    frequent_tokens = _find_frequent_tokens(examples, min_count)
    # A high-confidence token is already a rule, so only weak (low-confidence) tokens are combined. A minimal
    # rule never has two equivalent tokens (found in the same URLs), so mine one representative per group.
    weak_tokens = frequent_tokens.filter(~is_confident).groupBy(
        "holders", "blocked", "urls"
    )
    weak_tokens = stage(
        weak_tokens.agg(
            F.min("token").alias("token"), collect_list("token").alias("twins")
        ),
        "weak-tokens",
    )
    is_long = (col("blocked") > 0) & (size("tokens") > config.basket_size)
    baskets, long_count = stage_with_count(
        _build_baskets(examples, weak_tokens).withColumn("is_long", is_long),
        "baskets",
        "is_long",
    )

    rule_dfs = [_mine_short_baskets(baskets, weak_tokens, min_count, is_confident)]
    if long_count:
        rule_dfs.extend(
            _mine_long_baskets(baskets, weak_tokens, min_count, is_confident)
        )
    multi_token_rules = stage(
        reduce(DataFrame.unionByName, rule_dfs).distinct(), "combined"
    )
    single_token_rules = frequent_tokens.filter(is_confident).select(
        array("token").alias("items"), "blocked", "urls"
    )
    rules = _with_anchor_token(
        _expand_equivalent_tokens(multi_token_rules, weak_tokens).unionByName(
            single_token_rules
        ),
        frequent_tokens,
    )
    support = col("blocked") / max(1, total_blocked)
    return stage(
        rules.select(
            "items", "anchor", support.alias("support"), confidence.alias("confidence")
        ),
        "rules",
    )


def _find_frequent_tokens(examples: DataFrame, min_count: int) -> DataFrame:
    """Find tokens in at least ``min_count`` blocked URLs, with counts and a 128-bit URL set digest (``holders``)."""
    hash_cols = {half: xxhash64(lit(half), "tokens") for half in ("high", "low")}
    occurrences = examples.withColumns(hash_cols).withColumn("token", explode("tokens"))
    url_set_digest = struct(*(bit_xor(half).alias(half) for half in hash_cols))
    token_stats = occurrences.groupBy("token").agg(
        *_count_aggregates(), url_set_digest.alias("holders")
    )
    return stage(token_stats.filter(col("blocked") >= min_count), "tokens")


def _build_baskets(examples: DataFrame, weak_tokens: DataFrame) -> DataFrame:
    """Aggregate URL counts by basket: a URL's sorted ``tokens``, restricted to ``weak_tokens``."""
    example_tokens = examples.withColumn(
        "example", sha2(array_join("tokens", " "), 256)
    )
    example_tokens = example_tokens.select(
        "example", "blocked", "urls", explode("tokens").alias("token")
    )
    return (
        keyed_join(example_tokens, weak_tokens.select("token"), "token", "left_semi")
        .groupBy("example", "blocked", "urls")
        .agg(sort_array(collect_list("token")).alias("tokens"))
        .groupBy("tokens")
        .agg(*_count_aggregates())
    )


def _mine_short_baskets(
    baskets: DataFrame, weak_tokens: DataFrame, min_count: int, is_confident: Column
) -> DataFrame:
    """Mine minimal high-confidence itemsets that are frequent in short baskets alone, counted over all baskets."""
    itemsets = _find_frequent_itemsets(
        baskets.filter("blocked > 0 AND NOT is_long"), min_count
    )
    itemsets = stage(_with_anchor_token(itemsets, weak_tokens), "anchored")
    itemset_counts = (
        _match_rules(baskets, itemsets)
        .groupBy("items", "anchor")
        .agg(*_count_aggregates())
    )
    rules = stage(itemset_counts.filter(is_confident), "confident")
    redundant_rules = _match_rules(rules.selectExpr("items AS tokens"), rules).filter(
        "size(items) < size(tokens)"
    )
    return rules.join(
        redundant_rules.selectExpr("tokens AS items").distinct(), "items", "left_anti"
    )


def _find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Run FP-growth to find the sorted ``items`` shared by at least ``min_count`` blocked URLs."""
    # Cap replication at ``min_count`` copies, which already makes every subset of the basket frequent.
    copies = explode(sequence(lit(1), least("blocked", lit(min_count))))
    transactions = baskets.select("tokens", copies).selectExpr("tokens AS items")
    transactions, transaction_count = stage_with_count(
        transactions, "repeated", lit(True)
    )
    if transaction_count < min_count:
        return transactions.limit(0)
    model = FPGrowth(
        itemsCol="items", minSupport=(min_count - 0.5) / transaction_count
    ).fit(transactions)
    return stage(
        model.freqItemsets.select(sort_array("items").alias("items")), "combinations"
    )


def _mine_long_baskets(
    baskets: DataFrame, weak_tokens: DataFrame, min_count: int, is_confident: Column
) -> Iterator[DataFrame]:
    """Yield the minimal frequent, high-confidence itemsets found in any long basket, one DataFrame per size.

    An itemset is extended only while it is frequent, contains no rule, and each of its tokens excludes an
    allowed URL that the other tokens match. A token that excludes none could be dropped from any superset
    without lowering support or confidence, so no such superset is a minimal rule.
    """
    # Baskets are small but expensive to process, so size-based partitioning would create too few tasks.
    baskets = baskets.repartition(shuffle_partitions(baskets), "tokens")
    extension_tokens = F.filter("tokens", lambda token: token > element_at("items", -1))
    subsets = transform("items", lambda item: array_remove("items", item))
    frontier = weak_tokens.selectExpr(
        "array(token) AS items", "token AS anchor", "blocked", "urls"
    )
    has_frontier = True
    while has_frontier:
        candidates = (
            _match_rules(baskets, frontier.select("items", "anchor"))
            .withColumn("token", explode(extension_tokens))
            .groupBy(array_append("items", col("token")).alias("items"))
            .agg(*_count_aggregates(), bool_or("is_long").alias("is_long"))
            .filter(col("is_long") & (col("blocked") >= min_count))
        )
        non_redundant = (
            candidates.withColumn("part", explode(subsets))
            .join(
                frontier.selectExpr("items AS part", "urls - blocked AS allowed"),
                "part",
            )
            .groupBy("items", "blocked", "urls")
            .agg(expr("count_if(urls - blocked < allowed) AS needed"))
            .filter("needed = size(items)")
        )
        itemsets, has_frontier = stage_with_count(
            _with_anchor_token(non_redundant.drop("needed"), weak_tokens),
            "level",
            ~is_confident,
        )
        yield itemsets.filter(is_confident)
        frontier = itemsets.filter(~is_confident)


def _expand_equivalent_tokens(rules: DataFrame, weak_tokens: DataFrame) -> DataFrame:
    """Expand each rule into every combination of equivalent tokens, since they may not co-occur in unseen URLs."""
    max_rule_size = rules.agg(F.max(size("items"))).first()[0] or 1
    rule_tokens = keyed_join(
        rules.withColumn("token", explode("items")),
        weak_tokens.select("token", "twins"),
        "token",
        "inner",
    )
    expanded = rule_tokens.groupBy("items", "blocked", "urls").agg(
        collect_list("twins").alias("choices")
    )
    choice_cols = [f"choice_{position}" for position in range(max_rule_size)]
    for position, name in enumerate(choice_cols):
        expanded = expanded.withColumn(name, explode_outer(get("choices", position)))
    return expanded.select(
        sort_array(array_compact(array(*choice_cols))).alias("items"), "blocked", "urls"
    )


def _with_anchor_token(itemsets: DataFrame, token_stats: DataFrame) -> DataFrame:
    """Add an ``anchor`` column containing the rarest token in each itemset's ``items``."""
    itemset_tokens = itemsets.withColumn("token", explode("items"))
    itemset_tokens = keyed_join(
        itemset_tokens,
        token_stats.selectExpr("token", "urls AS token_urls"),
        "token",
        "inner",
    )
    rarest_token = min_by("token", struct("token_urls", "token"))
    return itemset_tokens.groupBy(*itemsets.columns).agg(rarest_token.alias("anchor"))


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``items`` are a subset of its ``tokens``.

    The join key is ``anchor``, so a row is only checked against rules whose rarest token it contains.
    """
    probes = df.withColumn("anchor", explode("tokens"))
    candidates = keyed_join(probes, rules, "anchor", "inner", right_repeats=True)
    return candidates.filter("forall(items, item -> array_contains(tokens, item))")


def _count_aggregates() -> list[Column]:
    return [F.sum("blocked").alias("blocked"), F.sum("urls").alias("urls")]


def _apply_rule_list(urls: DataFrame, rule_list: DataFrame) -> DataFrame:
    """Add ``rule`` and ``verdict`` by looking up each URL's domain suffixes and path prefixes."""
    rules = rule_list.filter("host != '' AND verdict IN ('allow', 'block')").select(
        _ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rules = stage(rules, "rule-list")
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    probes = urls.withColumn("host", _url_host()).select(
        "url", explode(domains).alias("domain")
    )
    path_lengths = rules.groupBy("domain").agg(
        collect_set(length("path")).alias("lengths")
    )
    prefixes = keyed_join(probes, path_lengths, "domain", "inner").withColumn(
        "length", explode("lengths")
    )
    prefixes = prefixes.select(
        "url", concat("domain", left(_url_path(), col("length"))).alias("rule")
    )
    verdicts = rules.groupBy(concat("domain", "path").alias("rule")).agg(
        F.max("verdict").alias("verdict")
    )
    best_rule = F.max(struct(length("rule"), "verdict", "rule")).alias("winner")
    best_matches = (
        keyed_join(prefixes, verdicts, "rule", "inner").groupBy("url").agg(best_rule)
    )
    return urls.join(best_matches, "url", "left").select(
        "url", "winner.rule", "winner.verdict"
    )


def _url_tokens() -> Column:
    """Extract the distinct lowercased tokens of ``url``, each prefixed with its URL component."""

    def extract_tokens(part: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(regexp_extract("url", URL_PARTS_PATTERN, group)),
            lit(TOKEN_PATTERN),
            0,
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return sort_array(
        array_distinct(
            concat(
                extract_tokens("host", 1),
                extract_tokens("path", 2),
                extract_tokens("query", 3),
            )
        )
    )


def _url_host() -> Column:
    return _ascii_lower(regexp_extract("url", URL_PARTS_PATTERN, 1))


def _url_path() -> Column:
    return regexp_extract("url", URL_PARTS_PATTERN, 2)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
