"""Resolve chains of linked rows to any depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.operators.joins import lookup_join
from coldlake.runtime import materialize


def find_chain_ends(links_df: DataFrame) -> DataFrame:
    """Find the terminal node of each chain, given links (``id``, ``target``) with unique ids.

    Returns ``id``, ``end`` (the first id reached with no outgoing link) and ``depth`` (the number
    of links followed). ``end`` and ``depth`` are null for a chain that leads into a cycle.

    Uses pointer jumping: each iteration points every unresolved row at its target's target, which
    doubles the distance covered, so a chain of n links takes about log2(n) iterations. In an
    acyclic chain the unresolved row nearest the end always resolves, so an iteration that resolves
    nothing means all remaining rows lead into cycles.
    """
    initial_df = links_df.select(
        "id", "target", F.expr("1L AS depth"), F.expr("false AS done")
    )
    unresolved_df = materialize(initial_df)
    resolved_df = unresolved_df.limit(0)
    unresolved_count = unresolved_df.count()
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        updated_df = materialize(
            _pointer_jump(unresolved_df, unresolved_df.unionByName(resolved_df))
        )
        resolved_df = resolved_df.unionByName(updated_df.filter("done"))
        unresolved_df = updated_df.filter("NOT done")
        unresolved_count, previous_count = unresolved_df.count(), unresolved_count
    return resolved_df.select("id", F.col("target").alias("end"), "depth").unionByName(
        unresolved_df.select("id"), allowMissingColumns=True
    )


def _pointer_jump(unresolved_df: DataFrame, all_links_df: DataFrame) -> DataFrame:
    next_hops_df = all_links_df.selectExpr(
        "id AS target", "struct(target, depth, done) AS next"
    )
    return lookup_join(unresolved_df, next_hops_df, ["target"], "left").select(
        "id",
        F.coalesce("next.target", "target").alias("target"),
        (F.col("depth") + F.zeroifnull("next.depth")).alias("depth"),
        F.coalesce("next.done", F.lit(True)).alias("done"),
    )
