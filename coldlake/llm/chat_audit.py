"""Parse formatted chat windows to verify that no content was dropped, altered or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlake.functions.evaluation import evaluate_once
from coldlake.llm.chat_template import extract_masked_texts, parse_turns
from coldlake.llm.text import sha256


def conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Compute per-conversation digests from only the texts and masks of ``build_chat_windows``.

    Returns ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline) for non-repeated
    turns, ``loss_chars`` and ``loss_sha256`` for all text in the loss spans, and the total
    ``formatted_chars`` across windows. SHA-256 does not support partial aggregation, so unlike
    formatting, this audit requires each conversation's text to fit in a single row.
    """
    text, turns = F.col("text"), F.col("turns")
    new_turns = F.filter(
        parse_turns(text), lambda _, index: index >= F.col("n_repeated")
    )
    serialized_turns = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    window_struct = F.struct(
        "position",
        F.array_join(serialized_turns, "").alias("turns"),
        F.array_join(extract_masked_texts(text, F.col("loss_spans")), "").alias("loss"),
    )

    def concat_windows(field: str) -> Column:
        return F.array_join(F.col("pieces")[field], "")

    return (
        windows_df.withColumn("turns", evaluate_once(new_turns))
        .groupBy("conv_id")
        .agg(
            F.sum(F.size(turns)).alias("n_turns"),
            F.sort_array(F.collect_list(window_struct)).alias("pieces"),
            F.sum(F.length(text)).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha256(concat_windows("turns")).alias("turns_sha256"),
            F.length(concat_windows("loss")).cast("long").alias("loss_chars"),
            sha256(concat_windows("loss")).alias("loss_sha256"),
            "formatted_chars",
        )
    )
