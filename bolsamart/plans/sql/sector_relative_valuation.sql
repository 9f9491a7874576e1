-- uses: first_fundamentals, first_quotes
SELECT day, ticker, sector, p_l, count(*) OVER peer_group AS peers,
       median(p_l) OVER peer_group AS sector_median,
       (rank() OVER (PARTITION BY day, sector ORDER BY p_l) - 1) / peers AS cheaper_share
FROM first_fundamentals JOIN first_quotes USING (ticker, day)
WHERE p_l > 0 AND sector IS NOT NULL
WINDOW peer_group AS (PARTITION BY day, sector)
