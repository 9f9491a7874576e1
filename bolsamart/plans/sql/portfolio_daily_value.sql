-- uses: moves, prices, quote_days
WITH held AS (
    SELECT usuario_id, ticker, quote_days.day, sum(change) AS quantity
    FROM moves JOIN quote_days ON moves.day <= quote_days.day
    GROUP BY ALL
    HAVING quantity > 0
)
SELECT usuario_id, held.day, count(*) AS holdings, sum(quantity * close) AS market_value
FROM held ASOF JOIN prices ON prices.ticker = held.ticker AND held.day >= prices.day
GROUP BY ALL
