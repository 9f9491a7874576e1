-- uses: first_quotes, run_days
WITH steps AS (
    SELECT ticker, day AS seen, lead(day) OVER (PARTITION BY ticker ORDER BY day) AS seen_again
    FROM first_quotes
), gaps AS (
    SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missed_runs
    FROM steps JOIN run_days ON day > seen AND day < seen_again
    GROUP BY ticker, seen
)
SELECT gaps.*, count(line_id) AS trades
FROM gaps LEFT JOIN bronze_trades AS trade
  ON trade.ticker = gaps.ticker AND data_movimentacao BETWEEN gap_start AND gap_end
GROUP BY ALL
