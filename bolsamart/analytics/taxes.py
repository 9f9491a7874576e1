"""Monthly capital gains tax for individuals under Brazilian rules for exchange-traded assets.

Gains use the average cost basis. Losses are carried forward separately in three categories:
ordinary trades in shares and depositary receipts, day trades in those assets, and all trades in
real estate funds. Withholding tax is unknown and therefore not deducted.

Sales whose gain cannot be computed are never dropped. They are reported in one of three columns:

    unpriced_shares      the sale has neither a broker price nor a quote
    unknown_cost_sales   the shares were held, but their purchase price is unknown
    uncovered_sales      the quantity sold exceeds the holding recorded in the trade sheet
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lag,
    least,
    lit,
    sign,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from bolsamart.analytics.splits import (
    infer_splits,
    with_split_factor,
    with_later_splits,
)
from bolsamart.functions.logic import is_true
from bolsamart.operators.days import get_latest_day
from bolsamart.operators.joins import (
    as_of_join,
    is_hot_key,
    lookup,
    never_broadcast,
    salted_lookup,
)
from bolsamart.operators.moving_cost import with_opening_balance
from bolsamart.operators.slices import choose_slice_count
from bolsamart.scratch import materialize
from bolsamart.sources.views import (
    POSITION_KEY,
    TICKER_DAY_KEY,
    effective_trades,
    latest_attribute,
)
from bolsamart.warehouse.users import filter_valid_users


@dataclass(frozen=True)
class TaxRules:
    """Tax rates by category, and the monthly sales limit up to which share gains are exempt."""

    ordinary_rate: float = 0.15
    day_trade_rate: float = 0.20
    fund_rate: float = 0.20
    exempt_sales: float = 20_000


CURRENT_RULES = TaxRules()


def price_trades_with_fees(
    trades: DataFrame, executions: DataFrame, quotes: DataFrame, fundamentals: DataFrame
) -> DataFrame:
    """Return split-adjusted trades through the last quote day, with their `price` and `fees`.

    Use the broker price, falling back to the latest non-outlier close as of the trade date. The
    price is null if neither is available.
    """
    last_quote_day = get_latest_day(quotes)
    factor = col("factor")
    prices = materialize(with_split_factor(infer_splits(quotes, fundamentals)))
    adjusted_close = (col("close") / factor).alias("close")
    closes = prices.where("NOT is_outlier").select(*TICKER_DAY_KEY, adjusted_close)
    trades_with_executions = trades.join(never_broadcast(executions), "line_id", "left")
    trade_lines = effective_trades(trades_with_executions, "price", "fees")
    trade_lines = materialize(
        trade_lines.where(col("day") <= last_quote_day)
        if last_quote_day
        else trade_lines
    )
    # Only trades without a broker price need to be shuffled for the as-of join.
    has_broker_price = is_true(col("price") > 0)
    quoted_trades = as_of_join(
        trade_lines.where(~has_broker_price), closes, "ticker", last_quote_day
    )
    trade_lines = trade_lines.where(has_broker_price).unionByName(
        materialize(quoted_trades), allowMissingColumns=True
    )
    adjusted_columns = {
        "bought": col("bought") * factor,
        "sold": col("sold") * factor,
        "price": when(has_broker_price, col("price") / factor).otherwise(col("close")),
        "fees": greatest("fees", lit(0.0)),
    }
    return (
        with_later_splits(trade_lines, prices)
        .withColumns(adjusted_columns)
        .drop("close", "as_of_day")
    )


def compute_disposals(priced_trades: DataFrame) -> DataFrame:
    """Compute `shares`, `sales` and `gain` net of fees for each position and day with a sale.

    Shares bought and sold on the same day are day trades; only the remainder changes the position.
    No gain is recognized on `unpriced` shares, or on `uncovered` or `unknown_cost` sales.
    """
    # Daily netting and cost basis share one shuffle by position. Hot keys are netted before it.
    spark = priced_trades.sparkSession
    is_hot = is_hot_key(priced_trades, POSITION_KEY)
    non_hot_trades = priced_trades.where(~is_hot)
    num_partitions = choose_slice_count(spark, priced_trades.count())
    # Let Spark size the partitions unless there are too many rows per core to sort in memory.
    is_large = num_partitions > spark.sparkContext.defaultParallelism
    repartitioned = (
        non_hot_trades.repartition(num_partitions, *POSITION_KEY)
        if is_large
        else non_hot_trades.repartition(*POSITION_KEY)
    )
    return _compute_disposals(repartitioned).union(
        _compute_disposals(priced_trades.where(is_hot))
    )


def _compute_disposals(priced_trades: DataFrame) -> DataFrame:
    bought = col("bought")
    sold = col("sold")
    price = col("price")

    def sum_priced_shares(quantity: Column) -> Column:
        return zeroifnull(F.sum(when(price.isNotNull(), quantity)))

    def average_price(quantity: Column, fee_sign: int) -> Column:
        amount = quantity * price + sign(quantity) * fee_sign * col("fees")
        return zeroifnull(try_divide(F.sum(amount), sum_priced_shares(quantity)))

    def build_disposal(
        is_day_trade: bool,
        shares: Column,
        covered: Column,
        cost_col: str,
        costed_fraction_col: str,
    ) -> Column:
        priced_fraction = col("received_part")
        unit_proceeds = col("received_part") * col("received")
        return struct(
            lit(is_day_trade).alias("is_day_trade"),
            shares.cast("double").alias("shares"),
            (shares * (1 - priced_fraction)).alias("unpriced"),
            (shares * unit_proceeds).alias("sales"),
            (covered * (1 - col(costed_fraction_col)) * unit_proceeds).alias(
                "unknown_cost"
            ),
            ((shares - covered) * unit_proceeds).alias("uncovered"),
            (
                covered
                * col(costed_fraction_col)
                * priced_fraction
                * (col("kept") - col(cost_col))
            ).alias("gain"),
        )

    # Netting by day first also limits each position to one row per calendar day.
    daily_totals = priced_trades.groupBy(*POSITION_KEY, "day").agg(
        least(F.sum(bought), F.sum(sold)).alias("turned"),
        F.sum(bought - sold).alias("change"),
        average_price(bought, 1).alias("paid"),
        try_divide(sum_priced_shares(bought), F.sum(bought)).alias("paid_part"),
        average_price(sold, 0).alias("received"),
        average_price(sold, -1).alias("kept"),
        try_divide(sum_priced_shares(sold), F.sum(sold)).alias("received_part"),
    )
    day_traded = col("turned")
    net_sold = -col("change")
    disposals = array(
        build_disposal(True, day_traded, day_traded, "paid", "paid_part"),
        build_disposal(False, net_sold, least(net_sold, "held"), "cost", "costed_part"),
    )
    sale_days = with_opening_balance(daily_totals, POSITION_KEY, "day").where(
        "received_part IS NOT NULL"
    )
    return sale_days.select(*POSITION_KEY, "day", inline(disposals)).where("shares > 0")


def _round_to_cents(amount: Column) -> Column:
    return F.round(amount, 2)


def compute_monthly_taxes(
    typed_disposals: DataFrame, rules: TaxRules = CURRENT_RULES
) -> DataFrame:
    """Compute tax per user, month and category from `compute_disposals` rows with an asset `type`.

    Because losses carry forward, the cumulative taxable gain is the running maximum of the
    cumulative net gain. The unused loss is that maximum minus the current cumulative net gain.
    """
    zero, category = lit(0.0), col("category")
    category_expr = when(col("type") == "fund", "fund").when(
        col("is_day_trade"), "day_trade"
    )
    rate = (
        when(category == "fund", rules.fund_rate)
        .when(category == "day_trade", rules.day_trade_rate)
        .otherwise(rules.ordinary_rate)
    )

    def sum_for_stocks(amount_col: str) -> Column:
        return F.sum(when(col("type") == "stock", col(amount_col)))

    is_exempt = (category == "ordinary") & (
        _round_to_cents(sum_for_stocks("sales")) <= rules.exempt_sales
    )
    carryforward_window = Window.partitionBy("usuario_id", "category").orderBy("month")
    net_gain = col("gain") - col("exempt_gain")
    peak = col("peak")
    return (
        typed_disposals.withColumn("category", category_expr.otherwise("ordinary"))
        .groupBy("usuario_id", trunc("day", "month").alias("month"), "category")
        .agg(
            F.round(F.sum("shares"), 6).alias("shares_sold"),
            F.round(F.sum("unpriced"), 6).alias("unpriced_shares"),
            _round_to_cents(F.sum("sales")).alias("sales"),
            _round_to_cents(F.sum("unknown_cost")).alias("unknown_cost_sales"),
            _round_to_cents(F.sum("uncovered")).alias("uncovered_sales"),
            _round_to_cents(F.sum("gain")).alias("gain"),
            _round_to_cents(
                greatest(when(is_exempt, sum_for_stocks("gain")), zero)
            ).alias("exempt_gain"),
        )
        .withColumn("result", F.sum(net_gain).over(carryforward_window))
        .withColumn("peak", greatest(F.max("result").over(carryforward_window), zero))
        .withColumn(
            "taxable_gain",
            _round_to_cents(peak - lag(peak, 1, 0.0).over(carryforward_window)),
        )
        .withColumn(
            "loss_used", _round_to_cents(greatest(net_gain - col("taxable_gain"), zero))
        )
        .withColumn("loss_carried", _round_to_cents(peak - col("result")))
        .withColumn("tax", _round_to_cents(col("taxable_gain") * rate))
        .drop("result", "peak")
    )


def compute_capital_gains(
    priced_trades: DataFrame,
    quotes: DataFrame,
    users: DataFrame,
    rules: TaxRules = CURRENT_RULES,
) -> DataFrame:
    """Build each user's tax statement from the output of `price_trades_with_fees`.

    `nome` is null for users missing from the user list.
    """
    asset_types = materialize(latest_attribute(quotes, "type"))
    typed_disposals = salted_lookup(
        materialize(compute_disposals(priced_trades)),
        asset_types,
        ["ticker"],
        salt_by=["usuario_id"],
    )
    taxes = compute_monthly_taxes(typed_disposals, rules)
    user_names = filter_valid_users(users).select(col("id").alias("usuario_id"), "nome")
    return lookup(taxes, user_names, ["usuario_id"]).select(
        "usuario_id", "nome", *taxes.columns[1:]
    )
