-- uses: screened_days
WITH numbered AS (
    SELECT *, rank() OVER by_day - rank() OVER (PARTITION BY ticker, passes ORDER BY day) AS spell,
           lead(day) OVER by_day AS next_day, lead(price) OVER by_day AS next_price
    FROM screened_days
    WINDOW by_day AS (PARTITION BY ticker ORDER BY day)
)
SELECT ticker, min(day) AS first_day, max(day) AS last_day, count(*) AS snapshots,
       first(price ORDER BY day) AS entry_price, last(next_day ORDER BY day) AS exit_day,
       last(next_price ORDER BY day) AS exit_price
FROM numbered
WHERE passes
GROUP BY ticker, spell
