-- uses: kept_quotes
WITH member AS (
    SELECT ticker, name, logo, sector, type, min(day) AS first_day, max(day) AS last_day
    FROM kept_quotes
    GROUP BY ALL
)
SELECT rank() OVER (ORDER BY first_day, member) AS id, * FROM member
