"""Split large candidate groups of documents that share boilerplate but are not near duplicates.

Documents with the same long footer land in the same MinHash buckets. Prefix filtering (Chaudhuri,
Ganti and Kaushik, 2006) separates them by their remaining text: under a global shingle ordering,
the prefixes of two near duplicates must overlap. Shingles are ordered rarest first, and a shingle
is *common* if the total weight of the texts containing it exceeds the chunk weight. Near-duplicate
pairs then fall into two cases:

- They share a rare shingle, so both are assigned to the small group of the rarest one they share.
- They share only common shingles, so both consist mostly of common shingles. Only these documents
  stay in their original group.

Pairs that meet the similarity threshold are never separated.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.llm.batches import map_partitions
from coldlake.llm.odd_sketch import Sketcher
from coldlake.operators.joins import lookup_join, salted_join
from coldlake.operators.skew import detect_skewed_keys
from coldlake.runtime import materialize, materialize_result

_SHINGLE_SCHEMA = "id long, weight long, version long, shingles array<long>"


def regroup_by_rare_shingles(
    members: DataFrame, chunk_weight: int, texts: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Regroup members so that any two near duplicates that shared a group still share one.

    Args:
        members: ``group``, ``id`` and ``weight``, as for ``link_within_groups``.
        chunk_weight: A shingle is common if the total weight of its texts exceeds this value.
        texts: ``id`` and ``text`` as UTF-8 bytes. An id may have several texts.
        sketcher: Defines the shingling and the similarity threshold.
    """

    def build_groups() -> DataFrame:
        members_df = materialize(members)
        weights_df = materialize(
            members_df.groupBy("id").agg(F.max("weight").alias("weight"))
        )
        recurring_df = _recurring_shingles(texts.join(weights_df, "id"), sketcher)
        profiles_df = materialize(
            _build_shingle_profiles(recurring_df, chunk_weight, sketcher.min_percent)
        )
        regrouped_df = profiles_df.select(
            F.explode("rare_groups").alias("group"), "id", "weight"
        )
        member_profiles_df = members_df.drop("weight").join(
            profiles_df.drop("rare_groups"), "id"
        )
        return (
            _filter_by_common_shingles(
                materialize(member_profiles_df), sketcher.min_percent
            )
            .union(regrouped_df)
            .distinct()
        )

    return materialize_result(members.sparkSession, build_groups)


def _recurring_shingles(texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return each text's shingle count (``size``) and the shingles it shares, rarest first."""
    versions_df = texts.select("id", "weight", F.xxhash64("text"), "text")
    shingles_df = materialize(
        map_partitions(
            versions_df, partial(_compute_shingles, sketcher), _SHINGLE_SCHEMA
        )
    ).selectExpr(
        "id",
        "weight",
        "version",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shared_df = materialize(
        shingles_df.groupBy("shingle")
        .agg(F.count("*"), F.sum("weight"), F.min("id"))
        .toDF("shingle", "holders", "load", "first")
        .filter("holders > 1")
    )
    skewed_keys = detect_skewed_keys(shared_df, ["shingle"], "holders")
    return (
        salted_join(shingles_df, shared_df, ["shingle"], "inner", skewed_keys)
        .groupBy("id", "weight", "version", "size")
        .agg(
            F.sort_array(F.collect_set(F.struct("load", "shingle", "first"))).alias(
                "recurring"
            )
        )
    )


def _build_shingle_profiles(
    texts: DataFrame, chunk_weight: int, min_percent: int
) -> DataFrame:
    """Return each text's ``common`` shingle count and the ``rare_groups`` it is assigned to.

    A shingle's group is keyed by the lowest id that contains it, so the many shingles of a few
    long near duplicates produce one group instead of thousands.
    """
    min_overlap = F.expr(f"(size * {min_percent} + 99) div 100")
    rare_shingles = F.filter(
        "recurring", lambda shingle: shingle["load"] <= chunk_weight
    )
    prefix = F.slice(
        rare_shingles, 1, F.greatest(F.size("recurring") - min_overlap + 1, F.lit(0))
    )
    group_ids = F.transform(
        F.array_distinct(prefix["first"]), lambda first_id: F.xxhash64(first_id)
    )
    common_count = F.size("recurring") - F.size(rare_shingles)
    return texts.select(
        "id",
        "weight",
        "size",
        common_count.alias("common"),
        group_ids.alias("rare_groups"),
    )


def _filter_by_common_shingles(members: DataFrame, min_percent: int) -> DataFrame:
    """Keep members that could match another member of their group on common shingles alone.

    The other member adds all its non-common shingles to the union, so the group's minimum
    non-common count gives an upper bound on the Jaccard similarity.
    """
    min_counts_df = materialize(
        members.groupBy("group").agg(F.expr("min(size - common) AS fewest"))
    )
    return (
        lookup_join(members, min_counts_df, ["group"], "inner")
        .filter(
            100 * F.col("common").cast("long") >= min_percent * F.expr("size + fewest")
        )
        .select("group", "id", "weight")
    )


def _compute_shingles(sketcher: Sketcher, texts: Iterator[tuple]) -> Iterator[tuple]:
    return (
        (*metadata, sketcher.shingles(text).view("int64")) for *metadata, text in texts
    )
