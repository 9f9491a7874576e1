-- uses: first_quotes
WITH changes AS (
    SELECT *, (name, logo, sector, type) AS state FROM first_quotes
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ticker ORDER BY day)
)
SELECT ticker, (rank() OVER by_day)::INT AS version, name, logo, sector, type, day AS valid_from,
       lead(day) OVER by_day AS valid_to
FROM changes
WINDOW by_day AS (PARTITION BY ticker ORDER BY day)
