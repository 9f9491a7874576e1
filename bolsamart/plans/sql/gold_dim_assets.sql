-- uses: kept_quotes
WITH member AS (SELECT ticker, name, logo, sector, type FROM kept_quotes GROUP BY ALL)
SELECT rank() OVER (ORDER BY member) AS id, * FROM member
