WITH RECURSIVE carried AS (
    SELECT DISTINCT stock AS ticker, nullif(lower(trim(name, ' ')), '') AS name
    FROM bronze_quotes
    WHERE stock IS NOT NULL
), reached(ticker, other) AS (
    SELECT ticker, ticker FROM carried
    UNION
    SELECT reached.ticker, b.ticker
    FROM reached JOIN carried AS a ON a.ticker = other JOIN carried AS b USING (name)
)
SELECT reached.ticker, min(other) AS issuer, count(DISTINCT other) AS group_size,
       count(DISTINCT name) AS names
FROM reached JOIN carried ON carried.ticker = other
GROUP BY ALL
