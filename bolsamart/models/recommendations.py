"""Ticker recommendations based on user sector affinity and popularity within each sector.

A ticker's score is the probability that the user's next new ticker is in its sector, multiplied by
its share of that sector's buyers. The probability is the user's own sector distribution, smoothed
towards the global distribution.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from bolsamart.operators.joins import never_broadcast, salted_lookup, with_group_totals
from bolsamart.operators.pick import top_per_key
from bolsamart.operators.running import OrderedGroups, row_count, sum_of
from bolsamart.scratch import materialize
from bolsamart.sources.views import POSITION_KEY, effective_trades, latest_attribute

# Smoothing strength: the global sector distribution counts as this many of a user's own tickers.
PRIOR_TICKERS = 5

_OVERALL = "overall"


def _get_purchases_before(
    trades: DataFrame, quotes: DataFrame, cutoff: date | None
) -> DataFrame:
    """Return the distinct quoted tickers each user bought before `cutoff`, with as-of sectors."""
    is_before_cutoff = col("day") < lit(cutoff)
    quoted_tickers = quotes.select("ticker").distinct()
    sectors = quoted_tickers.join(
        latest_attribute(quotes.where(is_before_cutoff), "sector"), "ticker", "left"
    )
    purchases = (
        effective_trades(trades)
        .where(is_before_cutoff & ~col("is_sale"))
        .select(*POSITION_KEY)
    )
    return salted_lookup(
        purchases.distinct(),
        sectors,
        ["ticker"],
        "inner",
        salt_by=["usuario_id"],
        sized_like=purchases,
    )


def _rank_by_popularity(
    purchases_by_ranking: DataFrame, purchase_count: int
) -> DataFrame:
    """Compute each ticker's `position`, buyer `share` and `overall_share` per ranking (`chart`)."""
    buyers = col("buyers")
    buyer_counts = purchases_by_ranking.groupBy("chart", "ticker").agg(
        count("*").alias("buyers")
    )
    popularity_df = materialize(buyer_counts.withColumn("unpopularity", -buyers))
    rankings = (
        OrderedGroups.of(popularity_df, ["chart"], ["unpopularity", "ticker"])
        .so_far(position=row_count())
        .overall(chart_buyers=sum_of(buyers))
        .with_columns(
            share=buyers / col("chart_buyers"), overall_share=buyers / purchase_count
        )
    )
    return rankings.rows.select("chart", "position", "ticker", "share", "overall_share")


def recommend(
    trades: DataFrame, quotes: DataFrame, cutoff: date | None, places: int = 10
) -> DataFrame:
    """Recommend the top `places` tickers each user has not yet bought, using data before `cutoff`.

    Ticker order is the same for all users within a sector, and follows overall popularity across
    sectors a user has never bought from. Candidates can therefore be limited to the rankings of the
    user's own sectors and the overall ranking, each to a depth of `places` plus the number of
    tickers the user owns in it. This pruning does not change the result.
    """
    purchases = materialize(_get_purchases_before(trades, quotes, cutoff))
    sector_ranking_key = concat_ws(" ", lit("sector"), "sector")
    purchases_by_ranking = purchases.withColumn(
        "chart", explode(array(lit(_OVERALL), sector_ranking_key))
    )
    owned_counts = purchases_by_ranking.groupBy("usuario_id", "chart").agg(
        count("*").alias("owned")
    )
    candidate_ranks = with_group_totals(
        owned_counts, ["usuario_id"], all_owned=F.max("owned")
    ).withColumn("position", explode(sequence(lit(1), col("owned") + places)))
    user_affinity = when(col("chart") == _OVERALL, 0).otherwise(
        col("owned") * col("share")
    )
    weight = user_affinity + PRIOR_TICKERS * col("overall_share")
    rankings = _rank_by_popularity(purchases_by_ranking, purchases.count())
    scored_df = (
        salted_lookup(
            candidate_ranks,
            rankings,
            ["position", "chart"],
            "inner",
            salt_by=["usuario_id"],
        )
        .groupBy(*POSITION_KEY)
        .agg(F.max(weight / (col("all_owned") + PRIOR_TICKERS)).alias("score"))
        .join(never_broadcast(purchases), POSITION_KEY, "left_anti")
    )
    recommendations = top_per_key(
        scored_df, ["usuario_id"], [desc("score"), "ticker"], places
    )
    return recommendations.select("usuario_id", "place", "ticker", "score")
