-- uses: kept_quotes
SELECT ticker, day, count(*) AS row_count
FROM kept_quotes
GROUP BY ticker, day
HAVING count(ticker) != 1
