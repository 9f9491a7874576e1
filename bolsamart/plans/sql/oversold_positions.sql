-- uses: moves
WITH balances AS (
    SELECT DISTINCT usuario_id, ticker, day,
           (sum(change) OVER (PARTITION BY usuario_id, ticker ORDER BY day))::BIGINT AS balance
    FROM moves
)
SELECT usuario_id, ticker, min(day) FILTER (balance < 0) AS first_date,
       count(*) FILTER (balance < 0) AS negative_dates, min(balance) AS lowest_balance,
       arg_max(balance, day) AS final_balance
FROM balances
GROUP BY ALL
HAVING lowest_balance < 0
