"""Format conversations as training windows that fit a token budget.

A prefix sum of token counts gives each turn an offset, and offsets are bucketed into fixed-size
cells. The turns that start in a cell become a window's new turns, so windows are independent of
each other and a conversation of any length can be distributed across tasks. Each window starts
with the system turn and as much recent history as fits. Repeated turns are context only: each
assistant turn contributes to the loss in exactly one window. Everything runs in the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coldlake.functions.evaluation import evaluate_once
from coldlake.llm.chat_template import CLOSE, MARKER_TOKENS, escape_markers, turn_header
from coldlake.llm.text import null_to_empty
from coldlake.operators.joins import join_on
from coldlake.operators.skew import detect_skewed_keys
from coldlake.runtime import materialize, get_shuffle_partitions

_END_SENTINEL = 2**63 - 1
_SORT_PREFIX_CHARS = 100
_PASSTHROUGH_COLUMNS = ("conv_id", "role", "text", "tokens")


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count: one per run of up to four alphanumerics, one per other symbol."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


def build_chat_windows(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Build training windows from conversation turns (``conv_id``, ``turn``, ``role``, ``text``).

    Args:
        budget: Maximum tokens per window, including markers and repeated turns.
        history: Maximum tokens of earlier turns to repeat, excluding the system turn. Capped at
            half of the budget remaining after the system turn.
        count_tokens: Maps a text column to its token count. May return a precomputed column.

    Returns one row per window:
        conv_id, position: ``position`` is the token offset of the new turns and orders the windows.
        text, n_tokens: The formatted turns and their token count.
        n_turns, n_repeated: Number of turns, and of leading turns repeated from earlier windows.
        loss_spans: 0-based ``start`` and ``length``, in code points, of each new assistant text.
        over_budget: Whether a single turn plus the system turn exceeds the budget. Such a turn gets
            its own window and is not truncated.

    The system turn is a conversation's first turn, if it has that role. A null text or role is
    treated as empty. Null turn numbers sort last. Ties are broken by role, then by the text's first
    100 code points, then by its hash. Duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` form one conversation. Empty input yields no windows, and other columns are ignored.
    """
    if budget < 1 or history < 0:
        raise ValueError(
            "the budget must be positive and the history must not be negative"
        )
    text = null_to_empty("text")
    counted_df = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_END_SENTINEL)).alias("turn"),
        null_to_empty("role").alias("role"),
        text.alias("text"),
        # Add one token for the role.
        (
            F.greatest(count_tokens(text).cast("long"), F.lit(0)) + MARKER_TOKENS + 1
        ).alias("tokens"),
    )
    is_skewed = detect_skewed_keys(counted_df, ["conv_id"])
    if is_skewed is None:
        offsets_df = _with_token_offsets(counted_df)
    else:
        offsets_df = _with_token_offsets(counted_df.filter(~is_skewed)).union(
            _with_token_offsets_skewed(counted_df.filter(is_skewed))
        )

    # From here on, ``start`` is relative to the end of the system turn, whose own start is negative.
    system_offset = F.zeroifnull("system.start")
    remaining_budget = F.greatest(budget + system_offset, F.lit(1))
    history_budget = F.least(F.lit(history), F.floor(remaining_budget / 2))
    window_cols = {
        "start": F.col("position") + system_offset,
        "room": remaining_budget,
        "reach": history_budget,
    }
    windows_df = _split_into_windows(
        _group_into_cells(offsets_df.withColumns(window_cols))
    )
    history_turns = F.col("past")
    repeats_system = F.isnotnull("system") & (F.col("position") > 0)
    context = F.when(
        repeats_system, F.array_prepend(history_turns, F.col("system"))
    ).otherwise(history_turns)
    return _render_windows(
        windows_df.withColumn("context", evaluate_once(context)), budget
    )


def _with_token_offsets(counted_df: DataFrame) -> DataFrame:
    """Add ``position`` (total tokens of all earlier turns) and the conversation's ``system`` turn.

    This is the only shuffle of these texts, since all later steps group within a conversation. The
    repartition is explicit so that the sort keys are computed after it instead of being shuffled.
    """
    running_window = _cumulative_window(["conv_id"], _turn_order())
    return counted_df.repartition("conv_id").select(
        *_PASSTHROUGH_COLUMNS,
        (F.sum("tokens").over(running_window) - F.col("tokens")).alias("position"),
        F.first(_system_turn_struct()).over(running_window).alias("system"),
    )


def _with_token_offsets_skewed(counted_df: DataFrame) -> DataFrame:
    """Like ``_with_token_offsets``, for skewed conversations with too many rows for one task.

    Turns are range-partitioned into ordered slices, and only per-slice totals are combined.
    Duplicate rows are tie-broken by source partition ID, which is stable across task retries.
    """
    slice_keys = ["conv_id", "slice"]
    tokens = F.col("tokens")
    partition_id = F.spark_partition_id()
    partitioned_df = counted_df.withColumn("slice", partition_id).repartitionByRange(
        get_shuffle_partitions(counted_df.sparkSession),
        "conv_id",
        *_turn_order(),
        "slice",
    )
    sliced_df = materialize(partitioned_df.withColumn("slice", partition_id))
    system_turn = F.min_by(_system_turn_struct(), F.struct(*_turn_order()))
    totals_df = sliced_df.groupBy(*slice_keys).agg(
        F.sum(tokens).alias("tokens"), system_turn.alias("system")
    )
    running_window = _cumulative_window(["conv_id"], [F.col("slice")])
    slice_offsets_df = totals_df.select(
        *slice_keys,
        (F.sum(tokens).over(running_window) - tokens).alias("before"),
        F.first("system").over(running_window).alias("system"),
    )
    offset_in_slice = (
        F.sum(tokens).over(_cumulative_window(slice_keys, _turn_order())) - tokens
    )
    joined_df = join_on(
        sliced_df, materialize(slice_offsets_df), slice_keys, "inner", nulls_match=True
    )
    return joined_df.select(
        *_PASSTHROUGH_COLUMNS,
        (F.col("before") + offset_in_slice).alias("position"),
        "system",
    )


def _turn_order() -> list[Column]:
    """Return the turn sort keys, using a text prefix and hash because Spark samples range keys."""
    return [
        F.col("turn"),
        F.col("role"),
        F.left("text", F.lit(_SORT_PREFIX_CHARS)),
        F.xxhash64("text"),
    ]


def _cumulative_window(
    partition_cols: list[str], order_cols: list[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _system_turn_struct() -> Column:
    return F.when(
        F.col("role") == "system", _turn_struct(-F.col("tokens"), F.expr("0L"))
    )


def _turn_struct(start: Column, position: Column) -> Column:
    return F.struct(
        start.alias("start"),
        (start + F.col("tokens")).alias("end"),
        position.alias("position"),
        turn_header(F.col("role")).alias("heading"),
        escape_markers(F.col("text")).alias("body"),
        (F.col("role") == "assistant").alias("is_target"),
    )


def _group_into_cells(offsets_df: DataFrame) -> DataFrame:
    """Collect, in order, the turns that start in each cell or up to ``reach`` tokens before it.

    Their start offsets span at most the token budget, which bounds the array size.
    """
    first_cell = F.expr("greatest(start, 0) div (room - reach)")
    last_cell = F.expr("if(start < 0, 0, (start + reach) div (room - reach))")
    sorted_entries = F.sort_array(F.collect_list("entry"))
    return (
        offsets_df.select(
            "*", _turn_struct(F.col("start"), F.col("position")).alias("entry")
        )
        .withColumn("cell", F.explode(F.sequence(first_cell, last_cell)))
        .groupBy("conv_id", "cell", "room", "reach")
        .agg(sorted_entries.alias("entries"), F.first("system").alias("system"))
        .withColumn("origin", F.expr("cell * (room - reach)"))
    )


def _split_into_windows(cells_df: DataFrame) -> DataFrame:
    """Split cells into windows, each with its ``new`` and ``past`` turns.

    A cell's last turn may extend past the cell boundary by using up history budget. If it still
    does not fit, it gets its own window.
    """
    cell_start = F.col("origin")
    remaining_budget = F.col("room")
    cell_turns = F.filter(
        "entries", lambda turn: F.greatest(turn["start"], F.lit(0)) >= cell_start
    )

    def overflows(turn: Column) -> Column:
        return (turn["end"] > cell_start + remaining_budget) & (
            turn["start"] > cell_start
        )

    turn_groups = F.array(
        F.filter(cell_turns, lambda turn: ~overflows(turn)),
        F.filter(cell_turns, overflows),
    )
    first_turn = F.get("new", 0)
    last_turn = F.try_element_at("new", F.lit(-1))
    history_start = F.greatest(
        first_turn["start"] - F.col("reach"),
        last_turn["end"] - remaining_budget,
        F.lit(0),
    )
    history_turns = F.filter(
        "entries",
        lambda turn: turn["start"].between(history_start, first_turn["start"] - 1),
    )
    return cells_df.withColumn(
        "new", F.explode(F.filter(turn_groups, lambda group: F.size(group) > 0))
    ).select(
        "conv_id",
        "system",
        first_turn["position"].alias("position"),
        "new",
        history_turns.alias("past"),
    )


def _render_windows(windows_df: DataFrame, budget: int) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        return F.concat(turn["heading"], turn["body"], F.lit(CLOSE))

    def build_state(char_offset: Column, spans: Column) -> Column:
        return F.struct(char_offset.alias("chars"), spans.alias("spans"))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + F.length(turn["heading"])
        span = F.struct(start.alias("start"), F.length(turn["body"]).alias("length"))
        spans = F.when(turn["is_target"], F.array_append(acc["spans"], span))
        return build_state(
            acc["chars"] + F.length(render_turn(turn)), spans.otherwise(acc["spans"])
        )

    all_turns = F.concat("context", "new")
    n_tokens = F.aggregate(
        all_turns, F.expr("0L"), lambda acc, turn: acc + turn["end"] - turn["start"]
    )
    context_chars = F.length(F.array_join(F.transform("context", render_turn), ""))
    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    return windows_df.select(
        "conv_id",
        "position",
        F.array_join(F.transform(all_turns, render_turn), "").alias("text"),
        n_tokens.alias("n_tokens"),
        F.size(all_turns).alias("n_turns"),
        F.size("context").alias("n_repeated"),
        F.aggregate("new", build_state(context_chars, empty_spans), accumulate_spans)[
            "spans"
        ].alias("loss_spans"),
        (n_tokens > budget).alias("over_budget"),
    )
