"""Union multiple tables into a single DataFrame."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_labels(
    dfs_by_name: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames with the same columns, prepending a column that names each row's source."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
