-- uses: moves, prices, quote_days
WITH held AS (
    SELECT usuario_id, ticker, sum(change)::BIGINT AS quantity
    FROM moves
    WHERE day <= (SELECT max(day) FROM quote_days)
    GROUP BY ALL
)
SELECT held.*, day AS price_day, close, quantity * close AS market_value, sector
FROM held LEFT JOIN (SELECT DISTINCT ON (ticker) * FROM prices ORDER BY day DESC) USING (ticker)
WHERE quantity != 0
