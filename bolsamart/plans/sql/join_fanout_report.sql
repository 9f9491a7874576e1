-- uses: kept_fundamentals, kept_quotes
WITH counted AS (
    SELECT ticker, day, sum(f)::BIGINT AS f, sum(q)::BIGINT AS q, sum(t)::BIGINT AS t
    FROM (SELECT ticker, day, 1 AS f, 0 AS q, 0 AS t FROM kept_fundamentals
          UNION ALL SELECT ticker, day, 0, 1, 0 FROM kept_quotes
          UNION ALL SELECT ticker, data_movimentacao, 0, 0, 1 FROM bronze_trades)
    WHERE ticker IS NOT NULL
    GROUP BY ALL
)
SELECT ticker, day, f AS fundamentals_rows, q AS quote_rows, t AS trades,
       f * greatest(q, 1) - f AS surplus_indicator_rows,
       t * (greatest(f * greatest(q, 1), 1) - 1) AS surplus_trade_rows
FROM counted
WHERE f > 1 OR q > 1
