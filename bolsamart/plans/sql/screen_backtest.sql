-- uses: screened_days
WITH periods AS (
    SELECT min(_extracted_date)::DATE AS start_day,
           lead(start_day) OVER (ORDER BY start_day) AS end_day
    FROM bronze_fundamentals
    GROUP BY date_trunc('month', _extracted_date)
    QUALIFY end_day IS NOT NULL
), outcomes AS (
    SELECT start_day, end_day, count(b.price) AS universe,
           count(b.price) FILTER (a.passes) AS picks,
           avg(b.price / a.price) AS universe_growth,
           avg(b.price / a.price) FILTER (a.passes) AS pick_growth
    FROM periods
    LEFT JOIN screened_days AS a ON a.day = start_day AND a.price > 0
    LEFT JOIN screened_days AS b ON b.day = end_day AND b.ticker = a.ticker AND b.price > 0
    GROUP BY ALL
)
SELECT *, product(coalesce(pick_growth, 1)) OVER (ORDER BY start_day) AS cumulative_growth
FROM outcomes
