-- uses: run_days
WITH dates AS (
    SELECT unnest(generate_series(DATE '2010-01-01', min(day), INTERVAL 1 DAY))::DATE AS data
    FROM run_days
    UNION
    SELECT day FROM run_days
)
SELECT rank() OVER (ORDER BY data) AS id, data FROM dates
