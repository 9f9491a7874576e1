-- uses: screened_days
-- The factor is that of the largest member that stays under the cap once all above it are capped.
WITH tried AS (
    SELECT day, ticker, market_cap, greatest(0.1, 1 / count(*) OVER (PARTITION BY day)) AS cap,
           row_number() OVER by_size AS place,
           (1 - (place - 1) * cap)
               / sum(market_cap) OVER (by_size ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
                   AS factor
    FROM screened_days
    WHERE passes AND market_cap > 0
    WINDOW by_size AS (PARTITION BY day ORDER BY market_cap DESC, ticker)
)
SELECT day, ticker, market_cap,
       least(cap, market_cap * arg_min(factor, place) FILTER (factor * market_cap <= cap + 1e-12)
                                   OVER (PARTITION BY day)) AS weight
FROM tried
