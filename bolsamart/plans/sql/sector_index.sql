-- uses: daily_growth
WITH sectors AS (
    SELECT sector, day, count(*) AS members, sum(growth * market_cap) / sum(market_cap) AS growth
    FROM daily_growth
    WHERE sector IS NOT NULL AND market_cap > 0 AND growth > 0.5 AND growth < 2
    GROUP BY ALL
)
SELECT *, 100 * product(growth) OVER (PARTITION BY sector ORDER BY day) AS level FROM sectors
