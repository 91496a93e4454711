"""Approximate metrics from mergeable sketches. Shuffle size scales with the number of matches, not sales volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetake.operators.frames import union_all
from gatetake.warehouse.dimensions import filter_known_customers

# 2^14 registers give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PERCENTILES = (25, 50, 75, 95)


def distinct_buyers(matches: DataFrame, *facts: DataFrame) -> DataFrame:
    """Estimate distinct buyers per match, per competition and overall by merging per-match HyperLogLog sketches."""
    match_sketches = (
        filter_known_customers(
            union_all(fact.select("session_id", "ext_id") for fact in facts)
        )
        .groupBy("session_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("ext_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    scopes = {
        "match": F.col("session_id"),
        "competition": F.col("competition_id"),
        "all": F.lit(None).cast("bigint"),
    }
    return (
        match_sketches.join(matches, "session_id")
        .withColumns(scopes)
        .unpivot(["n_rows", "sketch"], list(scopes), "scope", "scope_id")
        .groupBy("scope", "scope_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


def price_quantiles(tickets: DataFrame) -> DataFrame:
    """Return the exact min and max ticket price per session, with approximate quartiles and 95th percentile."""
    quantiles = F.percentile_approx(
        "amount", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        tickets.dropna(subset=["session_id", "amount"])
        .groupBy("session_id")
        .agg(
            F.count("*").alias("n_tickets"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(PERCENTILES)
            ),
        )
    )
