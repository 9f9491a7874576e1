-- uses: moves
WITH totals AS (
    SELECT date_trunc('month', day)::DATE AS month, upper(trim(ticker, ' ')) AS ticker,
           count(DISTINCT usuario_id) AS users, count(*) AS trades,
           sum(change)::BIGINT AS net_quantity
    FROM moves
    WHERE trim(ticker, ' ') != ''
    GROUP BY ALL
)
SELECT month,
       (rank() OVER (PARTITION BY month ORDER BY users DESC, trades DESC, ticker))::INT AS place,
       * EXCLUDE (month)
FROM totals
QUALIFY place <= 10
