"""URL filtering with a curated allow/block list, extended by association rules mined from labelled URLs by FP-growth."""

from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtriage.errors import InvalidInput
from voxtriage.llm.frames import checkpoint_to_storage, temp_column_name
from voxtriage.llm.words import ascii_lower
from voxtriage.runtime import spread

ALLOW, BLOCK = "allow", "block"
LIST_SCHEMA = "host string, path string, verdict string"
RULE_SCHEMA = "tokens array<string>, verdict string, support double, confidence double"

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.95

# Largest basket size for which FP-growth enumerates subsets quickly. Affects the algorithm used, not the rules found.
FP_GROWTH_ITEMS = 10


def extract_host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def tokenize_url(url: Column) -> Column:
    """Return the distinct lowercase alphabetic tokens, each prefixed with its URL component, e.g. ``host:casino``."""

    def tokenize_component(name: str, component: Column) -> Column:
        tokens = F.regexp_extract_all(F.lower(component), F.lit(r"\p{L}+"), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{name}:"), token))

    query = F.regexp_extract(url, "://[^?#]*([^#]*)", 1)
    parts = (
        tokenize_component("host", extract_host(url)),
        tokenize_component("path", extract_path(url)),
        tokenize_component("query", query),
    )
    return F.array_distinct(F.concat(*parts))


def _match_url_list(urls: DataFrame, url_list: DataFrame) -> DataFrame:
    """Return the URLs that match a list entry, with the ``rule`` and ``verdict`` of the longest match."""
    entries = checkpoint_to_storage(
        url_list.where(F.col("verdict").isin(ALLOW, BLOCK)).select(
            ascii_lower("host").alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
            "verdict",
        )
    )
    max_depth = (
        entries.agg(F.max(F.array_size(F.split("domain", r"\.")))).first()[0] or 1
    )
    labels = F.col("labels")
    rule = F.concat("domain", "prefix")
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_depth)))
    domains = F.transform(
        depths, lambda depth: F.array_join(F.slice(labels, -depth, depth), ".")
    )
    return (
        urls.select("url", F.split(extract_host(F.col("url")), r"\.").alias("labels"))
        .select("url", F.explode(domains).alias("domain"))
        .join(entries, "domain")
        .where(extract_path(F.col("url")).startswith(F.col("prefix")))
        .groupBy("url")
        .agg(
            F.max(
                F.struct(
                    F.length(rule), F.length("domain"), "verdict", rule.alias("rule")
                )
            ).alias("best")
        )
        .select("url", "best.rule", "best.verdict")
    )


def _match_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to every rule whose tokens are a subset of the URL's tokens.

    The inverted index keys each rule by its first (rarest) token, which limits the candidate rules per URL.
    """
    index = checkpoint_to_storage(rules.withColumn("token", F.get("tokens", 0)))
    return (
        urls.withColumn("url_tokens", tokenize_url(F.col("url")))
        .withColumn("token", F.explode_outer("url_tokens"))
        .join(index, "token")
        .where(F.size(F.array_except("tokens", "url_tokens")) == 0)
    )


def _find_frequent_items(occurrences: DataFrame, min_count: int) -> DataFrame:
    """Group frequent tokens that occur in exactly the same URLs as the ``members`` of one ``item``.

    URL sets are compared by size and a 128-bit digest.
    """
    digest = F.array(
        *[F.bit_xor(F.xxhash64(F.lit(salt), "url", "label")) for salt in range(2)]
    )
    return (
        occurrences.groupBy("token")
        .agg(F.count("*").alias("n_urls"), digest.alias("digest"))
        .where(F.col("n_urls") >= min_count)
        .groupBy("n_urls", "digest")
        .agg(
            F.min("token").alias("item"),
            F.collect_list(F.struct("n_urls", "token")).alias("members"),
        )
        .select("item", "members")
    )


def _count_rules_fp_growth(
    baskets: DataFrame, n_baskets: int, min_count: int
) -> DataFrame:
    """Return ``items``, ``verdict``, ``n_right`` and ``n_wrong`` for every frequent rule, using FP-growth."""
    n_partitions = baskets.sparkSession.sparkContext.defaultParallelism
    # Spark ML rounds minSupport up to a count. Subtract 0.5 so that floating-point error can't raise it by one.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / n_baskets, numPartitions=n_partitions
    )
    model = fp_growth.fit(
        baskets.select(F.array_append("basket", F.col("label")).alias("items"))
    )
    labels = F.lit([ALLOW, BLOCK])
    itemsets = checkpoint_to_storage(
        model.freqItemsets.select(
            F.sort_array(F.array_except("items", labels)).alias("items"),
            F.get(F.array_intersect("items", labels), 0).alias("verdict"),
            "freq",
        )
    )
    return (
        itemsets.where(F.col("verdict").isNotNull())
        .withColumnRenamed("freq", "n_right")
        .join(itemsets.where(F.col("verdict").isNull()).drop("verdict"), "items")
        .select(
            "items",
            "verdict",
            "n_right",
            (F.col("freq") - F.col("n_right")).alias("n_wrong"),
        )
    )


def _explode_subsets(rules: DataFrame) -> DataFrame:
    """Explode to one row per rule and ``item``, where ``shorter`` is the itemset without that item."""
    return rules.withColumn("item", F.explode("items")).withColumn(
        "shorter", F.array_remove("items", F.col("item"))
    )


def _count_rule_extensions(
    baskets: DataFrame, frontiers: Sequence[DataFrame], min_count: int
) -> DataFrame:
    """Count the frequent rules that extend a rule in the last frontier with one item later in sort order.

    If there are no frontiers, count single-item rules.
    """

    def extend_itemsets(df: DataFrame) -> DataFrame:
        suffix = F.slice("basket", F.col("pos") + 2, F.size("basket"))
        updates = {"items": F.array_append("items", F.col("item")), "basket": suffix}
        return (
            df.select("*", F.posexplode("basket").alias("pos", "item"))
            .withColumns(updates)
            .drop("pos", "item")
        )

    def build_counts(verdict: str, opposite: str) -> Column:
        return F.struct(
            F.lit(verdict).alias("verdict"),
            F.col(verdict).alias("n_right"),
            F.col(opposite).alias("n_wrong"),
        )

    candidates = extend_itemsets(
        spread(baskets).withColumn("items", F.array().cast("array<string>"))
    )
    for frontier in frontiers:
        candidates = extend_itemsets(candidates.join(frontier, "items", "left_semi"))
    return (
        candidates.groupBy("items")
        .agg(*[F.sum(label).alias(label) for label in (ALLOW, BLOCK)])
        .select(
            "items",
            F.inline(F.array(build_counts(ALLOW, BLOCK), build_counts(BLOCK, ALLOW))),
        )
        .where(F.col("n_right") >= min_count)
    )


def _count_rules_levelwise(baskets: DataFrame, min_count: int) -> DataFrame:
    """Count rules like ``_count_rules_fp_growth``, but level by level, skipping those guaranteed to be pruned.

    An item that removes no false positives can't raise the confidence of a rule or any of its extensions. A rule is
    therefore extended only if it has false positives, and fewer than it would with any one item removed.
    """
    baskets = checkpoint_to_storage(
        baskets.groupBy("basket").pivot("label", [ALLOW, BLOCK]).count().fillna(0)
    )
    levels = [checkpoint_to_storage(_count_rule_extensions(baskets, [], min_count))]
    frontiers = []
    while not (frontier := levels[-1].where(F.col("n_wrong") > 0)).isEmpty():
        frontiers.append(frontier)
        baskets = checkpoint_to_storage(
            baskets.withColumn("item", F.explode("basket"))
            .join(frontier.select(F.explode("items").alias("item")).distinct(), "item")
            .groupBy("basket", ALLOW, BLOCK)
            .agg(F.sort_array(F.collect_list("item")).alias("in_use"))
            .groupBy(F.col("in_use").alias("basket"))
            .agg(*[F.sum(label).alias(label) for label in (ALLOW, BLOCK)])
        )
        parent_rules = frontier.select(
            F.col("items").alias("shorter"),
            "verdict",
            F.col("n_wrong").alias("to_beat"),
        )
        extended_rules = (
            _explode_subsets(_count_rule_extensions(baskets, frontiers, min_count))
            .join(parent_rules, ["shorter", "verdict"])
            .groupBy(*frontier.columns)
            .agg(F.count("*").alias("n_open"), F.min("to_beat").alias("to_beat"))
            .where(
                (F.col("n_open") == F.size("items"))
                & (F.col("n_wrong") < F.col("to_beat"))
            )
        )
        levels.append(checkpoint_to_storage(extended_rules.select(*frontier.columns)))
    return reduce(DataFrame.union, levels)


def _prune_rules(rules: DataFrame, items: DataFrame) -> DataFrame:
    """Keep rules whose confidence drops when any one item is removed, and add each item's members as ``choices``."""
    parent_rules = rules.select(
        F.col("items").alias("shorter"), "verdict", F.col("confidence").alias("to_beat")
    )
    return (
        _explode_subsets(rules)
        .join(parent_rules, ["shorter", "verdict"], "left")
        .join(items, "item")
        .groupBy(*rules.columns)
        .agg(
            F.max("to_beat").alias("to_beat"),
            F.collect_list("members").alias("choices"),
        )
        .where(F.col("confidence") > F.coalesce("to_beat", F.lit(0.0)))
    )


def _expand_rules(rules: DataFrame) -> DataFrame:
    """Expand each rule into the Cartesian product of its items' members, with ``tokens`` sorted rarest first.

    A second member of the same item would match the same URLs, so that rule would be pruned.
    """
    max_items = rules.agg(F.max(F.size("choices"))).first()[0] or 1
    member_cols = [f"member_{pos}" for pos in range(max_items)]
    for pos, name in enumerate(member_cols):
        rules = rules.withColumn(name, F.explode_outer(F.get("choices", pos)))
    tokens = F.sort_array(F.array_compact(F.array(*member_cols)))["token"]
    return rules.select(tokens.alias("tokens"), "verdict", "support", "confidence")


def mine_url_rules(
    labelled: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    *,
    url_col: str = "url",
    verdict_col: str = "verdict",
) -> DataFrame:
    """Mine association rules ``tokens`` -> ``verdict``, with their ``support`` and ``confidence``.

    Uses every distinct URL labelled ``allow`` or ``block``. Other rows and null URLs are skipped, and empty input
    returns no rules. Every rule that meets both thresholds is found, but a rule is pruned if removing one of its tokens
    doesn't lower its confidence.

    FP-growth enumerates every subset of a frequent basket, so a URL template with 60 shared tokens is intractable.
    Tokens that occur in the same URLs are therefore mined as one item. If a basket still exceeds ``FP_GROWTH_ITEMS``,
    mining falls back to level-wise counting, which produces the same rules.
    """
    if not (0 < min_support <= 1 and 0 < min_confidence <= 1):
        raise InvalidInput("Support and confidence are shares above 0.")
    examples = labelled.select(
        F.col(url_col).alias("url"), F.col(verdict_col).alias("label")
    ).dropna()
    examples = checkpoint_to_storage(
        examples.where(F.col("label").isin(ALLOW, BLOCK)).distinct()
    )
    n_examples = examples.count()
    min_count = bisect_left(
        range(n_examples), min_support, key=lambda count: count / n_examples
    )
    occurrences = examples.withColumn("token", F.explode(tokenize_url(F.col("url"))))
    items = checkpoint_to_storage(_find_frequent_items(occurrences, min_count))
    baskets = checkpoint_to_storage(
        occurrences.join(items.select(F.col("item").alias("token")), "token")
        .groupBy("url", "label")
        .agg(F.sort_array(F.collect_list("token")).alias("basket"))
        .drop("url")
    )
    n_baskets, max_basket_size = baskets.agg(
        F.count("*"), F.max(F.size("basket"))
    ).first()
    if not n_baskets:
        return labelled.sparkSession.createDataFrame([], RULE_SCHEMA)
    if max_basket_size <= FP_GROWTH_ITEMS:
        rule_counts = _count_rules_fp_growth(baskets, n_baskets, min_count)
    else:
        rule_counts = _count_rules_levelwise(baskets, min_count)
    support = F.col("n_right") / n_examples
    confidence = F.col("n_right") / (F.col("n_right") + F.col("n_wrong"))
    rules = rule_counts.select(
        "items", "verdict", support.alias("support"), confidence.alias("confidence")
    )
    pruned_rules = checkpoint_to_storage(
        _prune_rules(rules.where(F.col("confidence") >= min_confidence), items)
    )
    return checkpoint_to_storage(_expand_rules(pruned_rules))


def classify_urls(
    pages: DataFrame,
    url_list: DataFrame,
    mined_rules: DataFrame | None = None,
    *,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``verdict`` and either the matching ``rule`` or ``mined_rule`` and its ``confidence``.

    An entry in ``url_list`` (``LIST_SCHEMA``) matches its host and all subdomains by path prefix. The longest match
    takes precedence, then the longer host, then ``block``. Unmatched URLs use the matching mined rule with the highest
    confidence, then support, then ``block``, and default to ``allow``. If ``mined_rules`` is omitted, rules are mined
    from these pages using the list's verdicts as labels.

    A URL that is null or lacks "://" has an empty host and path and no tokens. URL length is unlimited, and each
    distinct URL is classified once. Empty input returns no rows. Existing columns with the same names are overwritten.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    urls = checkpoint_to_storage(pages.select(url.alias("url")).distinct())
    list_matches = checkpoint_to_storage(_match_url_list(urls, url_list))
    rules = mine_url_rules(list_matches) if mined_rules is None else mined_rules
    mined_matches = (
        _match_mined_rules(
            urls.join(list_matches, "url", "left_anti"),
            rules.select("tokens", "verdict", "support", "confidence"),
        )
        .groupBy("url")
        .agg(
            F.max(F.struct("confidence", "support", "verdict", "tokens")).alias("best")
        )
        .select(
            "url",
            "best.verdict",
            F.col("best.tokens").alias("mined_rule"),
            "best.confidence",
        )
    )
    temp_col = temp_column_name()
    best_match = F.col(temp_col)
    matches = list_matches.unionByName(mined_matches, allowMissingColumns=True).select(
        F.struct("*").alias(temp_col)
    )
    output_cols = {
        "host": extract_host(url),
        "path": extract_path(url),
        "rule": best_match["rule"],
        "verdict": F.coalesce(best_match["verdict"], F.lit(ALLOW)),
        "mined_rule": best_match["mined_rule"],
        "confidence": best_match["confidence"],
    }
    return (
        pages.join(matches, url == best_match["url"], "left")
        .withColumns(output_cols)
        .drop(temp_col)
    )
