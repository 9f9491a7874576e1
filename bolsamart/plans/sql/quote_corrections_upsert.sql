SELECT stock AS ticker, _extracted_date::DATE AS day, * EXCLUDE (line_id, stock, _extracted_date)
FROM bronze_quotes
WHERE stock IS NOT NULL
QUALIFY rank() OVER (PARTITION BY ticker, day ORDER BY run_no DESC, line_id DESC) = 1
