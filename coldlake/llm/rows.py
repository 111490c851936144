"""Pass input columns through an operator without name collisions with its internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_columns(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack all columns into a struct named ``row`` and select ``extra_cols`` alongside it."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def unpack_columns(
    df: DataFrame, *col_names: str, **computed_cols: Column
) -> DataFrame:
    """Unpack ``row`` and append the result columns, replacing any column with the same name."""
    result_cols = {name: F.col(name) for name in col_names} | computed_cols
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    # With a single select, Spark could resolve a name in a result to an unpacked column's alias.
    result_df = df.select(
        "row", *(expr.alias(name) for name, expr in result_cols.items())
    )
    return result_df.select(
        *(F.col("row").getField(name).alias(name) for name in passthrough_cols),
        *result_cols
    )


def pack_metadata(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a packed ``row`` whose ``text`` field is set to null."""
    row_without_text = F.col("row").withField("text", F.lit(None).cast("string"))
    return pack_columns(docs_df, "doc_id", "text").withColumn("row", row_without_text)


def unpack_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack documents with the given text, recomputing ``n_chars`` if that column exists."""
    row_schema = df.schema["row"].dataType
    row = F.col("row").withField("text", text)
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars", F.length(text).cast(row_schema["n_chars"].dataType)
        )
    return unpack_columns(df.select(row.alias("row")))
