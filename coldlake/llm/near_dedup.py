"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute one signature per text, and pick one representative for each distinct shingle set.
2. Bucket candidates by MinHash band and verify them with odd sketches. Pairs that pass connect
   documents into *candidate clusters*. No text is shuffled up to this point.
3. Verify the links within each candidate cluster by comparing the exact shingle sets.

Buckets and clusters of any size are split as described in ``linking``. Those connected only by a
shared passage are regrouped by ``rare_shingles``. Neither step loses a link.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.llm.batches import map_partitions
from coldlake.llm.components import connected_components
from coldlake.llm.linking import link_within_groups
from coldlake.llm.odd_sketch import Sketcher, to_bitmaps, hamming_distances
from coldlake.llm.rare_shingles import regroup_by_rare_shingles
from coldlake.llm.rows import pack_columns, unpack_columns
from coldlake.llm.text import sha256, to_utf8
from coldlake.operators.joins import lookup_join
from coldlake.runtime import fits_broadcast, materialize, materialize_result

_SIGNATURE_SCHEMA = (
    "id long, n_shingles long, digest binary, bands array<long>, sketch binary"
)

# Shingles assumed per document when converting a chunk size from documents to shingles.
_SHINGLES_PER_WEIGHT_UNIT = 250


def find_near_duplicates(
    docs: DataFrame, sketcher: Sketcher = Sketcher(), chunk_docs: int = 2000
) -> DataFrame:
    """Assign each row (``doc_id``, ``text``) to a cluster of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component)
    and ``kept`` (whether the row has that id). Texts are split on whitespace, with ASCII letters
    lowercased. ``chunk_docs`` bounds task memory and does not affect the result.

    A null, empty or blank text has no shingles and matches nothing. Texts are never truncated.
    Rows that share an id are treated as one document with the links of all their texts, and each
    produces an output row. A row with a null id matches nothing and is kept, with a null component.
    Other columns are ignored.
    """

    def assign_components() -> DataFrame:
        texts = docs.select(
            F.col("doc_id").cast("long").alias("id"), to_utf8("text").alias("text")
        )
        signatures = materialize(
            map_partitions(
                texts, partial(_compute_signatures, sketcher), _SIGNATURE_SCHEMA
            )
        )
        components = _find_components(signatures.dropna(), texts, sketcher, chunk_docs)
        component_id = F.coalesce("component", "id")
        return signatures.join(components, F.col("id") == F.col("node"), "left").select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("id")).alias("kept"),
        )

    return materialize_result(docs.sparkSession, assign_components)


def drop_near_duplicates(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all of their columns.

    Kept rows with the same id and text are deduplicated deterministically.
    """
    assignments = find_near_duplicates(docs, sketcher).filter("doc_id IS NOT NULL")
    id_counts = assignments.groupBy("doc_id", "kept").count()
    ids_to_dedup = materialize(
        id_counts.filter("NOT kept OR count > 1").sortWithinPartitions("doc_id")
    )
    rows = pack_columns(docs, "doc_id")
    repeated_ids = ids_to_dedup.filter("kept")
    unique_rows = rows.join(ids_to_dedup, "doc_id", "left_anti").select("row")
    if repeated_ids.isEmpty():
        return unpack_columns(unique_rows)
    repeated_rows = rows.join(repeated_ids, "doc_id", "left_semi")
    representative_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
        "row"
    )
    deduped_rows = repeated_rows.groupBy("doc_id", sha256(F.col("row.text"))).agg(
        representative_row
    )
    return unpack_columns(unique_rows.union(deduped_rows.select("row")))


def _find_components(
    signatures: DataFrame, texts: DataFrame, sketcher: Sketcher, chunk_docs: int
) -> DataFrame:
    signature_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    ]
    representatives = materialize(
        signatures.groupBy("digest").agg(
            F.min("id").alias("id"), F.count("*").alias("rows"), *signature_aggs
        )
    )
    representative_ids = materialize(
        representatives.filter("rows > 1").selectExpr("digest", "id AS first")
    )
    digests = signatures.select("id", "digest")
    duplicates = materialize(
        lookup_join(digests, representative_ids, ["digest"], "inner").filter(
            "id != first"
        )
    )

    regroup = partial(regroup_by_rare_shingles, texts=texts, sketcher=sketcher)
    candidate_clusters = link_within_groups(
        representatives.select(
            F.explode("bands").alias("group"), "id", F.lit(1).alias("weight")
        ),
        representatives.select("id", "n_shingles", "sketch"),
        partial(_sketch_matcher, sketcher.min_percent, sketcher.max_distance),
        chunk_docs,
        regroup,
    )
    candidates = candidate_clusters.selectExpr(
        "component AS group", "explode(array(node, component)) AS id"
    )
    weights = representatives.selectExpr(
        "id", f"greatest(n_shingles, {_SHINGLES_PER_WEIGHT_UNIT}) AS weight"
    )
    members = materialize(candidates.distinct().join(weights, "id").distinct())
    # If the member ids fit in a broadcast, filter first so that only their texts are shuffled.
    member_ids = materialize(members.select("id").sortWithinPartitions("id"))
    verified_clusters = link_within_groups(
        members,
        (
            materialize(texts.join(member_ids, "id", "left_semi"))
            if fits_broadcast(member_ids)
            else texts
        ),
        partial(_shingle_matcher, sketcher.min_percent, sketcher.shingle_words),
        chunk_docs * _SHINGLES_PER_WEIGHT_UNIT,
        regroup,
    )
    # Linking duplicates directly to their representative's component keeps each component a star
    # graph, unless ids repeat.
    duplicate_links = lookup_join(
        duplicates,
        verified_clusters.withColumnRenamed("node", "first"),
        ["first"],
        "left",
    )
    edges = verified_clusters.union(
        duplicate_links.select("id", F.coalesce("component", "first"))
    )
    return connected_components(edges)


def _compute_signatures(sketcher: Sketcher, texts: Iterator[tuple]) -> Iterator[tuple]:
    return ((doc_id, *sketcher.sign(text)) for doc_id, text in texts)


def _sketch_matcher(
    min_percent: int,
    max_distance: int,
    n_shingles: Sequence[int],
    sketches: Sequence[bytes],
) -> Callable:
    """Build a matcher that filters candidates by sketch Hamming distance and shingle set size."""
    sizes = np.array(n_shingles)
    bitmaps = to_bitmaps(sketches)

    def find_matches(index: int, candidates: np.ndarray) -> np.ndarray:
        matches = candidates[
            hamming_distances(bitmaps[index], bitmaps[candidates]) <= max_distance
        ]
        size, match_sizes = sizes[index], sizes[matches]
        return matches[
            _meets_jaccard_threshold(
                min_percent, np.minimum(size, match_sizes), size, match_sizes
            )
        ]

    return find_matches


def _shingle_matcher(
    min_percent: int, shingle_words: int, texts: Sequence[bytes]
) -> Callable:
    """Build a matcher that filters candidates by the exact Jaccard similarity of their shingles."""
    shingle_ids = defaultdict(count().__next__)
    shingle_sets = []
    for text in texts:
        words = text.lower().split()
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingle_sets.append(
            np.fromiter(
                set(map(shingle_ids.__getitem__, zip(*shifted_words))), np.int32
            )
        )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    query_mask = np.zeros(len(shingle_ids), bool)
    # Shingles unique to one member limit its overlap, pruning most near misses before comparison.
    is_shared = np.bincount(np.concatenate(shingle_sets)) > 1
    shared_counts = np.array(
        [np.count_nonzero(is_shared[shingles]) for shingles in shingle_sets]
    )

    def find_matches(index: int, candidates: np.ndarray) -> np.ndarray:
        max_overlap = np.minimum(shared_counts[index], shared_counts[candidates])
        candidates = candidates[
            (max_overlap > 0)
            & _meets_jaccard_threshold(
                min_percent, max_overlap, sizes[index], sizes[candidates]
            )
        ]
        if not len(candidates):
            return candidates
        query_mask[shingle_sets[index]] = True
        hits = query_mask.take(
            np.concatenate(
                [shingle_sets[candidate] for candidate in candidates.tolist()]
            )
        )
        query_mask[shingle_sets[index]] = False
        overlap = np.add.reduceat(
            hits, sizes[candidates].cumsum() - sizes[candidates], dtype=np.int64
        )
        return candidates[
            _meets_jaccard_threshold(
                min_percent, overlap, sizes[index], sizes[candidates]
            )
        ]

    return find_matches


def _meets_jaccard_threshold(
    min_percent: int, overlap: np.ndarray, size: int, other_sizes: np.ndarray
) -> np.ndarray:
    return 100 * overlap >= min_percent * (size + other_sizes - overlap)
