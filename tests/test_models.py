"""Validate approximate aggregates and fitted models against exact results or held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, substring, when

from bolsamart.analytics import sketches
from bolsamart.models import peers, recommendations, regressions, sectors
from bolsamart.plans import activity, models, portfolios, screening
from bolsamart.plans.catalog import JOBS
from bolsamart.plans.equivalents import has_sql_equivalent
from bolsamart.schemas import METRICS
from bolsamart.sources.inputs import Inputs
from tests.support import (
    run_sql_equivalent,
    make_fundamentals_row,
    make_inputs,
    jan,
    make_quote,
    trade,
    to_sorted_tuples,
    write_inputs,
)

TEST_MONTH = date(2025, 2, 1)
INEXACT_JOBS = [
    name for name in JOBS if not has_sql_equivalent(name) and name != "daily_run"
]


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def frame(data_dir, query_name):
    return run_sql_equivalent(data_dir, query_name).to_pandas()


def collect_dated_trades(spark, data_dir):
    trades_df = Inputs(spark, data_dir).trades.select(
        "ticker", "data_movimentacao", "usuario_id"
    )
    return trades_df.dropna().collect()


@pytest.mark.parametrize("name", INEXACT_JOBS)
def test_empty_inputs_return_no_rows(spark, tmp_path, name):
    assert JOBS[name](spark, write_inputs(tmp_path)).collect() == []


def test_distinct_traders_are_close_to_exact_counts(spark, data_dir):
    traders = defaultdict(list)
    for ticker, day, user_id in collect_dated_trades(spark, data_dir):
        for period in (f"{day:%Y-%m}", "all"):
            traders[ticker, period].append(user_id)
    assert to_sorted_tuples(activity.approx_distinct_traders(spark, data_dir)) == [
        (*key, len(user_ids), pytest.approx(len(set(user_ids)), rel=0.03))
        for key, user_ids in sorted(traders.items())
    ]


def test_trader_sketches_merge_across_overlapping_batches(spark, tmp_path):
    trade_rows = [trade(user_id, "A", jan(2), 1) for user_id in range(30)]
    trades_df = make_inputs(spark, tmp_path, bronze_trades=trade_rows).trades
    first_summary_df, second_summary_df = (
        sketches.build_trader_summaries(trades_df.where(predicate))
        for predicate in ("usuario_id < 20", "usuario_id > 9")
    )
    merged_df = sketches.estimate_distinct_traders(
        first_summary_df.union(second_summary_df)
    )
    assert to_sorted_tuples(merged_df) == [
        ("A", "2025-01", 40, 30),
        ("A", "all", 40, 30),
    ]


def test_heavy_hitters_include_all_tickers_over_one_percent(spark, data_dir):
    counts = Counter(
        (day.year, ticker) for ticker, day, _ in collect_dated_trades(spark, data_dir)
    )
    year_totals = Counter(year for year, _ in counts.elements())
    heavy_hitters = activity.approx_heavy_tickers(spark, data_dir).collect()
    actual = {(row.ano, row.ticker): row for row in heavy_hitters}
    assert {
        key for key, count in counts.items() if 100 * count >= year_totals[key[0]]
    } <= set(actual)
    for key, row in actual.items():
        assert row.year_trades == year_totals[row.ano] <= 200 * counts[key]
        assert abs(row.trades - counts[key]) <= 0.005 * row.year_trades


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    ticker = (
        when(bucket < 10, "HEAVY").when(bucket < 14, "LIGHT").otherwise(F.hex("id"))
    )
    dated_df = spark.range(200_000).withColumn("data_movimentacao", lit(jan(2)))
    trades_df = dated_df.withColumn("ticker", ticker)
    actual = to_sorted_tuples(sketches.find_frequent_tickers(trades_df))
    assert actual == [(2025, "HEAVY", pytest.approx(2000, abs=400), 200_000)]


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    by_day = frame(data_dir, "first_fundamentals").groupby("day")
    actual = screening.approx_indicator_quantiles(spark, data_dir).collect()
    assert (
        len(actual) == (by_day[list(sketches.SCREENED_METRICS)].count() > 0).sum().sum()
    )
    for row in actual:
        values = by_day.get_group(row.day)[row.metric].dropna().to_numpy()
        assert row.n == len(values)
        for quantile, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = np.flatnonzero(np.sort(values) == value) + 1
            assert np.abs(ranks - quantile * row.n).min() <= 0.01 * row.n + 1


def test_money_weighted_return_gives_zero_npv_per_user(spark, data_dir):
    end_date = frame(data_dir, "quote_days").day.max()
    prices = {
        ticker: (group.day.to_numpy(), group.close.to_numpy())
        for ticker, group in frame(data_dir, "prices")
        .sort_values("day")
        .groupby("ticker")
    }
    cash_flows = defaultdict(list)
    holdings = defaultdict(Counter)
    for txn in frame(data_dir, "moves").itertuples():
        days, closes = prices.get(txn.ticker, ([date.max], []))
        if days[0] <= txn.day <= end_date:
            close = closes[np.searchsorted(days, txn.day, side="right") - 1]
            cash_flows[txn.usuario_id].append(
                ((end_date - txn.day).days, -txn.change * close)
            )
            holdings[txn.usuario_id][txn.ticker] += txn.change

    actual = portfolios.money_weighted_return(spark, data_dir).collect()
    assert {row.usuario_id: row.trades for row in actual} == {
        key: len(cash_flows[key]) for key in cash_flows
    }
    for user_id, _, rate in actual:
        terminal_flows = [
            (0, shares * prices[ticker][1][-1])
            for ticker, shares in holdings[user_id].items()
        ]
        days_to_end, amounts = np.array(cash_flows[user_id] + terminal_flows).T
        future_values = (
            amounts * (1 + np.array([[-0.05], [0.05], [rate or 0]])) ** days_to_end
        )
        net_low, net_high, net_at_rate = future_values.sum(axis=1) / np.abs(
            future_values
        ).sum(axis=1)
        assert (rate is not None) == (
            net_low * net_high < 0 and min(abs(net_low), abs(net_high)) > 1e-6
        )
        assert rate is None or abs(net_at_rate) <= 1e-6


def test_fair_values_match_daily_least_squares_fit(spark, data_dir):
    features = list(regressions.FAIR_VALUE_FEATURES)
    stocks = frame(data_dir, "first_fundamentals").dropna(subset=features)
    expected = []
    valid_stocks = stocks.query("p_vp > 0 and abs(roe) < 1 and abs(cresc_rec5a) < 1")
    for day, group in valid_stocks.groupby("day"):
        design = group[features].assign(intercept=1).to_numpy()
        fair_values = np.exp(
            design @ np.linalg.lstsq(design, np.log(group.p_vp), rcond=None)[0]
        )
        if len(group) >= 5:
            expected += [
                (day, ticker, p_vp, pytest.approx(value), pytest.approx(p_vp / value))
                for ticker, p_vp, value in sorted(
                    zip(group.ticker, group.p_vp, fair_values)
                )
            ]
    assert to_sorted_tuples(models.fair_value_regression(spark, data_dir)) == expected


def test_volume_forecasts_cover_the_last_month(spark, data_dir):
    quotes = frame(data_dir, "first_quotes").sort_values(["ticker", "day"])
    month_start = quotes.day.max().replace(day=1)
    expected = []
    for ticker, group in quotes.query("volume >= 0").groupby("ticker"):
        log_volumes = [pytest.approx(math.log1p(volume)) for volume in group.volume]
        test_indices = (
            i for i in range(5, len(group)) if group.day.iloc[i] >= month_start
        )
        expected += [
            (ticker, group.day.iloc[i], log_volumes[i], log_volumes[i - 1])
            for i in test_indices
        ]
    actual = to_sorted_tuples(models.forecast_volume(spark, data_dir))
    assert [row[:4] for row in actual] == expected
    assert all(math.isfinite(row[4]) for row in actual)


def test_volume_forecasts_beat_naive_baseline_without_data_leakage(spark, sample_dir):
    quotes_df = Inputs(spark, sample_dir).quotes
    midmonth = TEST_MONTH.replace(day=14)
    forecasts_df = regressions.forecast_volumes(quotes_df)
    actual, previous, predicted = np.array(
        to_sorted_tuples(forecasts_df, "actual", "previous", "predicted")
    ).T
    assert np.linalg.norm(predicted - actual) <= 0.95 * np.linalg.norm(
        previous - actual
    )

    perturbed_volume = when(col("day") < midmonth, col("volume")).otherwise(
        col("volume") * 9
    )
    perturbed_df = quotes_df.withColumn("volume", perturbed_volume)
    original_predictions, perturbed_predictions = (
        [row[-1] for row in to_sorted_tuples(df.where(col("day") <= midmonth))]
        for df in (forecasts_df, regressions.forecast_volumes(perturbed_df))
    )
    assert perturbed_predictions == pytest.approx(original_predictions)


def test_peer_clusters_are_compact_and_non_empty(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    metrics = list(peers.PEER_METRICS)
    stocks = (
        frame(data_dir, "first_fundamentals")
        .sort_values("day")
        .groupby("ticker")
        .tail(1)
    )
    stocks = stocks.dropna(subset=metrics).sort_values("ticker")
    points = ((stocks[metrics].rank(method="min") - 1) / len(stocks)).to_numpy()
    actual = to_sorted_tuples(models.stock_peer_clusters(spark, data_dir))
    tickers, days, clusters = map(np.array, zip(*actual))
    assert (list(tickers), list(days)) == (list(stocks.ticker), list(stocks.day))
    assert set(clusters) == set(range(8))
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert ((points - centroids[clusters]) ** 2).mean() <= 0.45 * points.var(
        axis=0
    ).mean()


def test_clustering_recovers_well_separated_groups(spark, tmp_path):
    stocks = [
        make_fundamentals_row(
            f"{group_id}-{i}", jan(2), p_vp=p_vp, ev_ebit=ev_ebit, divbrut__patrim=debt
        )
        for group_id, (p_vp, ev_ebit, debt) in enumerate(product([-1e9, 0.5], repeat=3))
        for i in range(7)
    ]
    stale_row = make_fundamentals_row(
        "0-0", jan(1), p_vp=9.0, ev_ebit=9.0, divbrut__patrim=9.0
    )
    null_ticker_row = make_fundamentals_row(None, jan(2), divbrut__patrim=1.0)
    data_dir = write_inputs(
        tmp_path, bronze_fundamentals=[*stocks, stale_row, null_ticker_row]
    )
    actual = models.stock_peer_clusters(spark, data_dir).collect()
    assert len(actual) == len(stocks)
    assert {row.cluster_no for row in actual} == set(range(8))
    assert len({(row.ticker[0], row.cluster_no) for row in actual}) == 8


def test_identical_stocks_share_a_cluster_with_fewer_stocks_than_clusters(
    spark, tmp_path
):
    debts = {"A": 1.0, "B": 1.0, "C": 2.0}
    stocks = [
        make_fundamentals_row(ticker, jan(2), divbrut__patrim=debt)
        for ticker, debt in debts.items()
    ]
    malformed_row = make_fundamentals_row("D", jan(2), divbrut__patrim=1.0, roic="-")
    data_dir = write_inputs(tmp_path, bronze_fundamentals=[*stocks, malformed_row])
    clusters = dict(
        to_sorted_tuples(
            models.stock_peer_clusters(spark, data_dir), "ticker", "cluster_no"
        )
    )
    assert set(clusters) == set("ABC")
    assert clusters["A"] == clusters["B"] != clusters["C"]


def test_sector_predictions_meet_leave_one_out_accuracy_threshold(spark, data_root):
    predictions = models.predict_missing_sector(
        spark, str(data_root / "sf0.1")
    ).collect()
    labelled = [row for row in predictions if row.known_sector]
    assert len(labelled) < len(predictions)
    assert {row.predicted_sector for row in predictions} <= {
        row.known_sector for row in labelled
    }
    assert (
        np.mean([row.predicted_sector == row.known_sector for row in labelled]) >= 0.6
    )


def test_sector_predictions_match_leave_one_out_refit(spark):
    num_features = len(METRICS)
    labels = np.array([*"xyz" * 15, "alone"])
    features = (
        np.random.default_rng(2).normal(size=(len(labels), num_features))
        + (labels == "x")[:, None]
    )
    labelled_df = spark.createDataFrame(
        zip(labels.tolist(), features.tolist()),
        "known_sector string, features array<double>",
    )
    ridge = (sectors.RIDGE + sectors.RIDGE_PER_STOCK * len(labels)) * np.eye(
        num_features
    )

    def refit_and_predict(held_out_index):
        train = pd.DataFrame(np.delete(features, held_out_index, 0))
        groups = train.groupby(np.delete(labels, held_out_index))
        residuals = (train - groups.transform("mean")).to_numpy()
        deltas = groups.mean() - features[held_out_index]
        distances = (
            deltas @ np.linalg.inv(residuals.T @ residuals + ridge) * deltas
        ).sum(axis=1)
        return (np.log(groups.size()) - len(train) * distances / 2).idxmax()

    predicted = sectors.fit_sectors(labelled_df).predict(features, pd.Series(labels))
    assert list(predicted) == [refit_and_predict(i) for i in range(len(labels))]


@pytest.mark.parametrize(
    ("known", "predicted"),
    [({"A": "x"}, {"A": None, "B": "x"}), ({"A": "x", "B": "y"}, {"A": "y", "B": "x"})],
)
def test_sector_prediction_excludes_own_label(spark, tmp_path, known, predicted):
    inputs = make_inputs(
        spark,
        tmp_path,
        bronze_fundamentals=[
            make_fundamentals_row("A", jan(2)),
            make_fundamentals_row("B", jan(2), p_l=None, roic="-"),
        ],
        bronze_quotes=[
            make_quote(ticker, jan(2), sector=sector)
            for ticker, sector in known.items()
        ],
    )
    predictions_df = sectors.predict_sectors(inputs.fundamentals, inputs.quotes)
    assert (
        dict(to_sorted_tuples(predictions_df, "ticker", "predicted_sector"))
        == predicted
    )


@pytest.mark.parametrize("max_training_stocks", [sectors.MAX_TRAINING_STOCKS, 20])
def test_predicts_sector_for_every_stock_when_training_set_is_capped(
    spark, tmp_path, max_training_stocks
):
    tickers = [f"T{i}" for i in range(10_050)]
    inputs = make_inputs(
        spark,
        tmp_path,
        bronze_fundamentals=[
            make_fundamentals_row(ticker, jan(2), p_l=i)
            for i, ticker in enumerate(tickers)
        ],
        bronze_quotes=[make_quote(ticker, jan(2), sector=ticker) for ticker in tickers],
    )
    tables = inputs.fundamentals, inputs.quotes
    predictions = sectors.predict_sectors(*tables, max_training_stocks).collect()
    assert len(predictions) == len(tickers)
    assert all(
        row.predicted_sector not in (None, row.known_sector) for row in predictions
    )
    assert len({row.predicted_sector for row in predictions}) <= max_training_stocks


def get_train_test_purchases(data_dir):
    """Return the quoted tickers each user bought, split at the start of the last quoted month."""
    quotes = frame(data_dir, "first_quotes")
    train = defaultdict(set)
    test = defaultdict(set)
    cutoff = quotes.day.max().replace(day=1)
    txns = frame(data_dir, "moves")
    for txn in txns[~txns.is_sale & txns.ticker.isin(quotes.ticker)].itertuples():
        (train if txn.day < cutoff else test)[txn.usuario_id].add(txn.ticker)
    return train, test


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(
    spark, sample_dir
):
    train, test = get_train_test_purchases(sample_dir)
    buyer_counts = Counter(ticker for tickers in train.values() for ticker in tickers)
    by_popularity = sorted(
        buyer_counts, key=lambda ticker: (-buyer_counts[ticker], ticker)
    )
    baseline_hits = sum(
        len(
            test[user_id].intersection(
                [ticker for ticker in by_popularity if ticker not in owned][:10]
            )
        )
        for user_id, owned in train.items()
    )
    actual = models.recommend_tickers(spark, sample_dir).collect()
    assert len(actual) == 10 * len(train)
    assert (
        sum(row.ticker in test[row.usuario_id] for row in actual) >= 1.1 * baseline_hits
    )


def test_recommendations_match_brute_force_scoring(spark, odd_dir):
    inputs, (train, _) = Inputs(spark, odd_dir), get_train_test_purchases(odd_dir)
    quotes_df = inputs.quotes.withColumn(
        "sector", nullif(substring("ticker", -1, 1), lit(""))
    )
    known_sectors = to_sorted_tuples(
        quotes_df.where(col("day") < jan(1)), "ticker", "sector"
    )
    sector_by_ticker = defaultdict(lambda: None, known_sectors)
    buyer_counts = Counter(ticker for tickers in train.values() for ticker in tickers)
    sector_totals = Counter(
        sector_by_ticker[ticker] for ticker in buyer_counts.elements()
    )
    prior = recommendations.PRIOR_TICKERS
    expected = []
    for user_id, owned in sorted(train.items()):
        owned_per_sector = Counter(sector_by_ticker[ticker] for ticker in owned)
        scores = {
            ticker: owned_per_sector[sector_by_ticker[ticker]]
            * (count / sector_totals[sector_by_ticker[ticker]])
            + prior * (count / buyer_counts.total())
            for ticker, count in sorted(buyer_counts.items())
            if ticker not in owned
        }
        expected += [
            (user_id, rank, ticker, pytest.approx(score / (len(owned) + prior)))
            for rank, (ticker, score) in enumerate(
                Counter(scores).most_common(2), start=1
            )
        ]
    assert (
        to_sorted_tuples(
            recommendations.recommend(inputs.trades, quotes_df, jan(1), places=2)
        )
        == expected
    )
