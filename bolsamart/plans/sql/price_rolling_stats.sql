-- uses: prices
WITH grown AS (
    SELECT ticker, day, close, close / lag(close) OVER (PARTITION BY ticker ORDER BY day) AS growth
    FROM prices
)
SELECT *, CASE WHEN count(close) OVER recent = 20 THEN avg(close) OVER recent END AS mean_20,
       CASE WHEN count(growth) OVER recent = 20 THEN stddev_samp(ln(growth)) OVER recent END
           AS volatility_20,
       close / max(close) OVER (PARTITION BY ticker ORDER BY day) AS of_peak
FROM grown
WINDOW recent AS (PARTITION BY ticker ORDER BY day ROWS 19 PRECEDING)
