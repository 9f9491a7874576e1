-- uses: valued_positions, first_fundamentals
WITH yields AS (SELECT DISTINCT ON (ticker) ticker, divyield FROM first_fundamentals
                ORDER BY day DESC)
SELECT usuario_id, coalesce(sector, 'unknown') AS sector, count(*) AS holdings,
       sum(held.market_value) AS market_value,
       sum(held.market_value) / sum(sum(held.market_value)) OVER (PARTITION BY usuario_id) AS share,
       sum(CASE WHEN divyield > 0 THEN held.market_value * divyield ELSE 0 END) AS yearly_dividends
FROM valued_positions AS held LEFT JOIN yields USING (ticker)
WHERE held.market_value > 0
GROUP BY 1, 2
