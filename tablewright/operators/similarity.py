"""An exact Jaccard set similarity self-join that avoids all-pairs comparison.

Identical sets are deduplicated first. Candidate pairs then come from prefix, size and position filters (Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection", 2008): with members ordered by ascending frequency,
two similar sets must share a member in their prefixes, so frequent members generate very few candidates.
Candidates are verified against the full sets. Sets are stored as one row per member, regardless of their size.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tablewright.operators.joins import lookup_join, tiled_join
from tablewright.operators.numbering import number_sorted
from tablewright.workspace import materialize


def _group_identical_sets(members_df: DataFrame, min_size: int) -> DataFrame:
    """Return ``(item, size, leader)``, where ``leader`` represents all sets with the same 128-bit fingerprint."""
    fingerprint_columns = ["size", "_low", "_high"]
    fingerprints_df = materialize(
        members_df.groupBy("item")
        .agg(
            count("*").alias("size"),
            expr("bit_xor(xxhash64(0, member)) AS _low"),
            expr("bit_xor(xxhash64(1, member)) AS _high"),
        )
        .filter(col("size") >= min_size)
    )
    representatives_df = fingerprints_df.groupBy(*fingerprint_columns).agg(
        F.min("item").alias("leader")
    )
    return materialize(
        lookup_join(
            fingerprints_df, representatives_df, fingerprint_columns, "inner"
        ).select("item", "size", "leader")
    )


def _rank_by_frequency(members_df: DataFrame) -> DataFrame:
    """Add ``remaining``, the length of the set's suffix starting at this member, in ascending frequency order."""
    frequency_df = members_df.groupBy("member").agg(count("*").alias("_frequency"))
    ranked_df = number_sorted(
        lookup_join(members_df, frequency_df, "member"),
        ["item", "_frequency", "member"],
        "_number",
    )
    max_rank_df = ranked_df.groupBy("item").agg(F.max("_number").alias("_last"))
    return lookup_join(ranked_df, max_rank_df, "item").selectExpr(
        "member", "item", "size", "_last - _number + 1 AS remaining"
    )


def _generate_candidate_pairs(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a superset of the similar pairs as ``(a, size_a, b, size_b)``, with the smaller set first."""
    numerator, denominator = threshold.as_integer_ratio()
    prefixes_df = materialize(
        _rank_by_frequency(members_df).filter(
            f"{denominator} * remaining >= {numerator} * size"
        )
    )
    # Matching a set of equal or greater size requires more overlap, so a shorter prefix is sufficient.
    short_prefixes_df = prefixes_df.filter(
        f"{numerator + denominator} * remaining >= {2 * numerator} * size"
    )
    prefix_matches_df = tiled_join(
        short_prefixes_df.toDF("member", "a", "size_a", "remaining_a"),
        prefixes_df.toDF("member", "b", "size_b", "remaining_b"),
        "member",
    )
    return (
        prefix_matches_df.filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(
            f"{numerator + denominator} * least(remaining_a, remaining_b) >= {numerator} * (size_a + size_b)"
        )
        .select("a", "size_a", "b", "size_b")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates_df: DataFrame, members_df: DataFrame, threshold: Fraction
) -> DataFrame:
    numerator, denominator = threshold.as_integer_ratio()
    candidate_members_df = tiled_join(
        candidates_df, members_df.selectExpr("item AS a", "member"), "a"
    )
    intersection_df = lookup_join(
        candidate_members_df,
        members_df.selectExpr("item AS b", "member"),
        ["b", "member"],
        "left_semi",
    )
    return (
        intersection_df.groupBy("a", "b", "size_a", "size_b")
        .agg(count("*").alias("in_both"))
        .selectExpr("a", "b", "in_both", "size_a + size_b - in_both AS in_either")
        .filter(f"{denominator} * in_both >= {numerator} * in_either")
    )


def jaccard_similarity_join(
    members_df: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return every pair of items whose member sets have a Jaccard similarity of at least ``threshold``.

    Args:
        members_df: two non-null columns, an item and a member of its set. Duplicate rows are ignored.
        min_size: items with fewer members are excluded.

    Returns:
        ``(item_a, item_b, in_both, in_either)``, with ``item_a < item_b``.
    """
    members_df = materialize(members_df.toDF("item", "member").distinct())
    items_df = _group_identical_sets(members_df, min_size)
    representatives_df = items_df.filter("item = leader").select("item", "size")
    distinct_sets_df = materialize(
        lookup_join(members_df, representatives_df, "item", "inner")
    )

    similar_pairs_df = _verify_candidate_pairs(
        materialize(_generate_candidate_pairs(distinct_sets_df, threshold)),
        distinct_sets_df,
        threshold,
    )
    identical_pairs_df = items_df.filter("item <> leader").selectExpr(
        "leader AS a", "leader AS b", "size AS in_both", "size AS in_either"
    )
    pairs_df = similar_pairs_df.unionByName(identical_pairs_df.distinct())
    for side in "ab":
        pairs_df = tiled_join(
            materialize(pairs_df),
            items_df.selectExpr(f"leader AS {side}", f"item AS _{side}"),
            side,
        )
    return pairs_df.filter("a <> b OR _a < _b").selectExpr(
        "least(_a, _b) AS item_a", "greatest(_a, _b) AS item_b", "in_both", "in_either"
    )
