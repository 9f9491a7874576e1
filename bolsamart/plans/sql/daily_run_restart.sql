-- uses: silver_quotes, silver_fundamentals
WITH stored_rows AS (
    SELECT 'quotes' AS table_name, extracted_date, ticker, id FROM silver_quotes
    UNION ALL
    SELECT unnest(['fundamentals', 'fact_indicadores']), extracted_date, ticker, id
    FROM silver_fundamentals
)
SELECT table_name, extracted_date AS day, count(*) AS row_count,
       count(*) - count(ticker) AS null_tickers, min(id) AS first_id, max(id) AS last_id
FROM stored_rows
GROUP BY ALL
