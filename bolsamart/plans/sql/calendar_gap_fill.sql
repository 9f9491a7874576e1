-- uses: silver_calendar
WITH dates AS (
    SELECT unnest(generate_series(min(data), max(data), INTERVAL 1 DAY))::DATE AS data
    FROM silver_calendar
)
SELECT rank() OVER (ORDER BY known.id NULLS LAST, data) AS id, data, known.id IS NULL AS added,
       (SELECT count(*) FROM bronze_trades WHERE data_movimentacao = data) AS trades
FROM dates LEFT JOIN silver_calendar AS known USING (data)
