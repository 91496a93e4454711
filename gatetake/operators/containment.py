"""A self-join on set containment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake.operators.joins import lookup_join
from gatetake.operators.versions import first_per_key


def find_subset_pairs(df: DataFrame, key_col: str, set_col: str) -> DataFrame:
    """Return row pairs, as `subset` and `superset` structs, where one row's non-empty set is contained in the other's.

    `key_col` must be unique and `set_col` an array without duplicates. Equal sets produce one pair, lower key first.
    A superset must contain the subset's least frequent member, so only that member is used as the join key. This
    avoids a quadratic join on members that most rows share.
    """
    index_df = df.select(
        key_col, F.struct(*df.columns).alias("row"), F.explode(set_col).alias("member")
    )
    counts_df = lookup_join(index_df, index_df.groupBy("member").count(), "member")
    rarest_member_df = first_per_key(
        counts_df, [key_col], [F.asc("count"), F.asc("member")]
    )
    subset = F.col("subset")
    superset = F.col("superset")
    return (
        rarest_member_df.selectExpr("member", "row AS subset")
        .join(index_df.selectExpr("member", "row AS superset"), "member")
        .filter(F.size(F.array_except(subset[set_col], superset[set_col])) == 0)
        .filter(
            (F.size(subset[set_col]) < F.size(superset[set_col]))
            | (subset[key_col] < superset[key_col])
        )
        .drop("member")
    )
