"""Predict a stock's sector from its fundamentals using linear discriminant analysis (LDA).

The model is built from additive statistics: one mean per sector and a scatter matrix. Subtracting
a stock's own contribution gives a leave-one-out prediction without refitting, so accuracy on known
sectors is an out-of-sample estimate of the accuracy of imputed ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    pandas_udf,
    percentile_approx,
    posexplode,
    tanh,
    when,
    xxhash64,
    zeroifnull,
)

from bolsamart.schemas import METRICS
from bolsamart.scratch import materialize
from bolsamart.session import run_concurrently
from bolsamart.sources.views import latest_attribute, latest_fundamentals

# Default cap on the number of labelled training stocks. This bounds the size of the model, which
# is serialized with every task.
MAX_TRAINING_STOCKS = 100_000
# Number of (stock, sector) scores held in memory at once.
_SCORES_PER_BLOCK = 2**20
# Per-stock and constant ridge terms on the scatter diagonal, to regularize near-collinear ratios.
RIDGE_PER_STOCK = 0.001
RIDGE = 0.05


@dataclass(frozen=True)
class SectorModel:
    """LDA model with sector means in whitened space, where within-sector scatter is the identity."""

    sectors: pd.Index
    counts: np.ndarray
    means: np.ndarray
    whitening: np.ndarray

    def predict(self, features: np.ndarray, training_labels: pd.Series) -> pd.Series:
        """Predict each row's sector, using leave-one-out for rows that have a training label."""
        num_blocks = len(features) * len(self.sectors) // _SCORES_PER_BLOCK + 1
        points = features @ self.whitening
        label_indices = self.sectors.get_indexer(training_labels)
        predictions = map(
            self._likeliest,
            np.array_split(points, num_blocks),
            np.array_split(label_indices, num_blocks),
        )
        return pd.Series(np.concatenate(list(predictions)))

    def _likeliest(self, points: np.ndarray, label_indices: np.ndarray) -> np.ndarray:
        sector_sizes = np.where(label_indices >= 0, self.counts[label_indices], 0)
        loo_factor = np.where(
            sector_sizes > 1, sector_sizes / np.maximum(sector_sizes - 1, 1), 0
        )
        residuals = points - self.means[label_indices]
        # Sherman-Morrison leave-one-out (LOO) distance correction for removing a residual from the scatter.
        correction = loo_factor / (1 - loo_factor * (residuals**2).sum(axis=1))
        loo_totals = self.counts.sum() - (label_indices >= 0)

        is_own_sector = label_indices[:, None] == np.arange(len(self.sectors))
        squared_distances = (points**2).sum(axis=1)[:, None] - 2 * points @ self.means.T
        squared_distances += (self.means**2).sum(axis=1)
        projections = (points * residuals).sum(axis=1)[
            :, None
        ] - residuals @ self.means.T
        scale = np.where(is_own_sector, loo_factor[:, None] ** 2, 1)
        loo_distances = scale * (
            squared_distances + correction[:, None] * projections**2
        )
        loo_counts = self.counts - is_own_sector
        scores = (
            np.log(np.maximum(loo_counts, 1)) - loo_totals[:, None] * loo_distances / 2
        )
        best_indices = np.where(loo_counts > 0, scores, -np.inf).argmax(axis=1)
        return np.where(loo_totals > 0, self.sectors[best_indices], None)


def _with_features(stocks: DataFrame) -> DataFrame:
    """Scale metrics by median and IQR, then into (-1, 1) with tanh. Impute nulls with the median."""
    quartiles_df = stocks.agg(
        *(percentile_approx(name, [0.25, 0.5, 0.75]) for name in METRICS)
    )

    def scale_metric(name: str, quartiles: list[float] | None) -> Column:
        q1, median, q3 = quartiles or (0, 0, 0)
        return zeroifnull(tanh((col(name) - median) / (2 * (q3 - q1) or 1)))

    features = array(*map(scale_metric, METRICS, quartiles_df.collect()[0]))
    return stocks.select("ticker", "known_sector", features.alias("features"))


def fit_sectors(train_df: DataFrame) -> SectorModel | None:
    """Fit LDA on a bounded sample's `features` and `known_sector`. Return None if it is empty."""
    features = [col("features")[i] for i in range(len(METRICS))]
    sector_stats = train_df.groupBy("known_sector").agg(
        count("*"), array(*map(avg, features))
    )
    moments = (
        train_df.select("features", posexplode("features").alias("axis", "value"))
        .groupBy("axis")
        .agg(array(*(F.sum(col("value") * feature) for feature in features)))
    )
    sector_rows, moment_rows = run_concurrently(
        train_df.sparkSession, sector_stats.collect, moments.collect
    )
    if not sector_rows:
        return None
    names, counts, means = zip(*sorted(sector_rows))
    counts, means = np.array(counts), np.array(means)
    scatter = (
        np.array([row for _, row in sorted(moment_rows)]) - (means.T * counts) @ means
    )
    scatter += (RIDGE + RIDGE_PER_STOCK * counts.sum()) * np.eye(len(features))
    whitening = np.linalg.inv(np.linalg.cholesky(scatter)).T
    return SectorModel(pd.Index(names), counts, means @ whitening, whitening)


def predict_sectors(
    fundamentals: DataFrame,
    quotes: DataFrame,
    max_training_stocks: int = MAX_TRAINING_STOCKS,
) -> DataFrame:
    """Return each stock's latest `known_sector`, if any, and a prediction from its latest metrics.

    The model is trained on at most `max_training_stocks`, sampled by hash, and scores all stocks.
    """
    known_sectors = latest_attribute(quotes, "sector").toDF("ticker", "known_sector")
    latest_df = latest_fundamentals(fundamentals, *METRICS).join(
        known_sectors, "ticker", "left"
    )
    stocks = _with_features(materialize(latest_df))
    ticker_hash = xxhash64("ticker")
    sorted_hashes = (
        stocks.where("known_sector IS NOT NULL")
        .select(ticker_hash.alias("draw"))
        .orderBy("draw")
    )
    hash_threshold = (
        sorted_hashes.limit(max_training_stocks).agg(F.max("draw")).collect()[0][0]
    )
    training_label = when(ticker_hash <= lit(hash_threshold), col("known_sector"))
    model = fit_sectors(stocks.where(training_label.isNotNull()))

    @pandas_udf("string")
    def predict_udf(features: pd.Series, training_labels: pd.Series) -> pd.Series:
        return model.predict(np.stack(features), training_labels)

    predicted = (
        predict_udf("features", training_label) if model else lit(None).cast("string")
    )
    return stocks.select("ticker", "known_sector", predicted.alias("predicted_sector"))
