"""Exact set-similarity self-join that avoids generating all item pairs within each group.

An item (a product) belongs to groups (the orders or users that have it). Prefix filtering (Chaudhuri et
al., ICDE 2006; Xiao et al., WWW 2008) sorts each item's groups by ascending size. If a match requires at least
n shared groups, one of them must come before the item's last n - 1, so candidates are generated from that
prefix alone. In a hot group, such as a wholesale order or a shared account, n is derived from the sizes of both
items, and the join key excludes pairs for which the group falls outside the prefix (positional filtering).
The deferred suffix groups are then verified individually for each candidate pair.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.measures import coalesce_zero
from shoplake.operators.ordered import (
    RunningAggregate,
    hot_key_slices,
    with_running_aggregates,
)
from shoplake.operators.skew import skew_join
from shoplake.sources.scratch import materialize

# A group with more items than this is hot. Its items are joined in tiles of about this size, one task per tile.
ITEMS_PER_TILE = 256
# An item's suffix groups are verified in batches (lanes) of this size, one task per batch.
GROUPS_PER_LANE = 1024
# Number of hash buckets that order groups of equal size and provide slice boundaries for hot items.
ORDER_BUCKETS = 1024

_PAIR_COLUMNS = ["item_a", "item_b", "size_a", "size_b"]


@dataclass(frozen=True)
class OverlapRule:
    """Match thresholds: `min_shared` common groups, Jaccard `min_similarity`, and `min_size` groups per item."""

    min_shared: int = 1
    min_similarity: Fraction = Fraction(0)
    min_size: int = 1

    def required(self, size_a: Column, size_b: Column) -> Column:
        """Return the minimum number of groups that two items of these sizes must share."""
        overlap_ratio = self.min_similarity / (1 + self.min_similarity)
        return F.greatest(
            F.lit(self.min_shared), _ceil_multiply(size_a + size_b, overlap_ratio)
        )

    def set_aside(self, size: Column) -> Column:
        """Return the suffix length: how many of an item's largest groups cannot produce a match on their own."""
        min_partner_size = F.greatest(
            F.lit(self.min_size), _ceil_multiply(size, self.min_similarity)
        )
        return self.required(size, min_partner_size) - 1


def overlapping_pairs(
    memberships: DataFrame, item: str, group: str, rule: OverlapRule
) -> DataFrame:
    """Return all pairs `item_a` < `item_b` that satisfy `rule`, with `size_a`, `size_b` and the `shared` count.

    `memberships` must be unique and non-null on `item` and `group`. It is scanned several times.
    """
    memberships = memberships.select(
        F.col(item).alias("item"), F.col(group).alias("group")
    )
    prefix_index = materialize(_build_prefix_index(memberships, rule))
    candidates = materialize(
        _join_on_prefixes(prefix_index.filter(F.col("in_prefix")), rule)
    )
    overlaps = _add_deferred_overlap(candidates, prefix_index)
    return overlaps.filter(
        F.col("shared") >= rule.required(F.col("size_a"), F.col("size_b"))
    )


def _ceil_multiply(count: Column, ratio: Fraction) -> Column:
    """Compute ceil(`count` * `ratio`) in integer arithmetic so that no pair at the threshold is lost."""
    return F.call_function(
        "div", count * ratio.numerator + ratio.denominator - 1, F.lit(ratio.denominator)
    )


def _build_prefix_index(memberships: DataFrame, rule: OverlapRule) -> DataFrame:
    """Annotate each membership with the item's `size`, its number of `later` groups, and an `in_prefix` flag.

    `crowded` counts the hot groups from this position onward. Hot groups always sort last.
    """
    with_group_size = skew_join(
        memberships,
        memberships.groupBy("group").agg(F.count("*").alias("group_size")),
        "group",
    )
    ranked = with_running_aggregates(
        with_group_size.withColumn(
            "bucket", F.pmod(F.hash("group"), F.lit(ORDER_BUCKETS))
        ),
        "item",
        ["group_size", "bucket", "group"],
        hot_key_slices(
            memberships, "item", F.col("group_size") * ORDER_BUCKETS + F.col("bucket")
        ),
        from_start=RunningAggregate(F.sum, F.lit(1)),
        from_end=RunningAggregate(F.sum, F.lit(1), backward=True),
        crowded=RunningAggregate(
            F.sum, (F.col("group_size") > ITEMS_PER_TILE).cast("int"), backward=True
        ),
    )
    remaining = F.col("from_end") - 1
    return (
        ranked.select(
            "item",
            "group",
            "crowded",
            remaining.alias("later"),
            (F.col("from_start") + remaining).alias("size"),
        )
        .filter(F.col("size") >= max(rule.min_size, rule.min_shared))
        .withColumn("in_prefix", F.col("later") >= rule.set_aside(F.col("size")))
    )


def _join_on_prefixes(prefixes: DataFrame, rule: OverlapRule) -> DataFrame:
    """Generate candidate pairs with their prefix overlap in `shared`, pruning those that can't satisfy `rule`."""
    is_hot_group = F.col("crowded") > F.col("later")
    member = F.struct("item", "size", "later", "crowded")
    small_groups = prefixes.filter(~is_hot_group).select("group", member.alias("a"))
    small_group_pairs = small_groups.join(
        small_groups.withColumnRenamed("a", "b"), "group"
    ).filter(F.col("a.item") < F.col("b.item"))
    hot_group_pairs = _join_on_hot_groups(
        prefixes.filter(is_hot_group).withColumn("member", member), rule
    )
    size_a, size_b = F.col("a.size"), F.col("b.size")
    min_overlap = rule.required(size_a, size_b)

    def suffix_length(side: str) -> Column:
        num_groups = F.greatest(
            rule.set_aside(F.col(f"{side}.size")),
            F.least(F.col(f"{side}.crowded"), min_overlap - 1),
        )
        return F.max(num_groups).alias(f"aside_{side}")

    candidates = (
        small_group_pairs.select("a", "b")
        .union(hot_group_pairs)
        .filter(F.least(size_a, size_b) >= min_overlap)
        .groupBy(
            *(
                F.col(f"{side}.{name}").alias(f"{name}_{side}")
                for name in ("item", "size")
                for side in "ab"
            )
        )
        .agg(
            F.count("*").alias("shared"),
            F.min(F.least("a.later", "b.later")).alias("later"),
            suffix_length("a"),
            suffix_length("b"),
        )
    )
    max_suffix_overlap = F.least("later", F.greatest("aside_a", "aside_b"))
    return candidates.filter(
        F.col("shared") + max_suffix_overlap
        >= rule.required(F.col("size_a"), F.col("size_b"))
    ).drop("later")


def _join_on_hot_groups(memberships: DataFrame, rule: OverlapRule) -> DataFrame:
    """Pair members `a` and `b` of a hot group if it and their remaining groups could reach the minimum overlap.

    This positional filter runs per class of members with equal `size` and `later`, so failing pairs are never built.
    """
    class_keys = ["group", "size", "later"]
    classes = memberships.groupBy(*class_keys).agg(
        F.ceil(F.count("*") / ITEMS_PER_TILE).alias("tiles")
    )
    tiled = skew_join(memberships, classes, class_keys).select(
        *class_keys, "member", F.pmod(F.xxhash64("item"), "tiles").alias("tile")
    )
    can_match = F.least("seeker.later", "later") + 1 >= rule.required(
        F.col("seeker.size"), F.col("size")
    )
    return (
        skew_join(
            memberships.select("group", F.col("member").alias("seeker")),
            classes,
            "group",
        )
        .filter(can_match & (F.col("size") <= F.col("seeker.size")))
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .join(tiled, [*class_keys, "tile"])
        .filter(
            (F.col("size") < F.col("seeker.size"))
            | (F.col("member.item") < F.col("seeker.item"))
        )
        .select(
            F.least("seeker", "member").alias("a"),
            F.greatest("seeker", "member").alias("b"),
        )
    )


def _add_deferred_overlap(candidates: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Add to `shared` the suffix groups of either item that also contain the other item."""

    def directed_pair(side: str, other_side: str) -> Column:
        fields = {
            "item": f"item_{side}",
            "aside": f"aside_{side}",
            "partner": f"item_{other_side}",
            "cut": f"aside_{other_side}",
        }
        return F.struct(*(F.col(column).alias(name) for name, column in fields.items()))

    directed = candidates.select(
        "*", F.inline(F.array(directed_pair("a", "b"), directed_pair("b", "a")))
    )
    batches = directed.withColumn(
        "lane",
        F.explode(F.sequence(F.lit(0), F.floor(F.col("aside") / GROUPS_PER_LANE))),
    )
    suffix_groups = prefix_index.filter(
        ~F.col("in_prefix") | (F.col("crowded") > F.col("later"))
    )
    suffix_batches = suffix_groups.select(
        "item",
        F.floor(F.col("later") / GROUPS_PER_LANE).alias("lane"),
        "group",
        "later",
    )
    # Always keep an item's last group so that pairs with empty suffixes aren't dropped.
    probes = skew_join(batches, suffix_batches, ["item", "lane"], "left").filter(
        coalesce_zero("later") < F.greatest("aside", F.lit(1))
    )
    partners = prefix_index.select(
        F.col("item").alias("partner"), "group", F.col("later").alias("partner_later")
    )
    # A group in both suffixes matches in both directions, so count it only from `item_a`.
    min_partner_offset = F.when(F.col("item") == F.col("item_a"), 0).otherwise(
        F.col("cut")
    )
    is_shared = (F.col("later") < F.col("aside")) & (
        F.col("partner_later") >= min_partner_offset
    )
    return (
        probes.join(partners, ["partner", "group"], "left")
        .groupBy(*_PAIR_COLUMNS)
        .agg((F.max("shared") + F.count_if(is_shared)).alias("shared"))
    )
