"""Cluster stocks into peer groups by valuation, profitability, growth and debt."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from bolsamart.operators.running import OrderedGroups
from bolsamart.scratch import materialize
from bolsamart.sources.views import TICKER_DAY_KEY, latest_fundamentals

PEER_METRICS = ("p_vp", "ev_ebit", "roic", "divyield", "cresc_rec5a", "divbrut__patrim")


def build_rank_features(stocks: DataFrame, stock_count: int) -> DataFrame:
    """Build `features` from each metric's percentile rank (fraction of stocks strictly lower)."""
    metrics_df = stocks.unpivot(TICKER_DAY_KEY, list(PEER_METRICS), "metric", "value")
    ranked_df = (
        OrderedGroups.of(metrics_df, ["metric"], ["value", "ticker"]).ranked().rows
    )
    percentile = col("below") / stock_count
    percentiles = (
        F.max(when(col("metric") == name, percentile)) for name in PEER_METRICS
    )
    return ranked_df.groupBy(*TICKER_DAY_KEY).agg(
        array_to_vector(array(*percentiles)).alias("features")
    )


def cluster_peers(
    fundamentals: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Run k-means on the latest metrics, using percentile ranks so no scale or outlier dominates."""
    stocks = materialize(latest_fundamentals(fundamentals, *PEER_METRICS).dropna())
    stock_count = stocks.count()
    if stock_count < 2:
        return stocks.select(*TICKER_DAY_KEY, lit(0).alias("cluster_no"))
    features_df = materialize(build_rank_features(stocks, stock_count))
    # The default block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(k=num_clusters, seed=seed, maxIter=30, tol=0.003, solver="row")
    clustered_df = k_means.fit(features_df).transform(features_df)
    return clustered_df.select(*TICKER_DAY_KEY, col("prediction").alias("cluster_no"))
