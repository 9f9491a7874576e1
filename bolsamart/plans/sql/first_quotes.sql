SELECT *, stock AS ticker, _extracted_date::DATE AS day
FROM bronze_quotes
WHERE stock IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY ticker, day)
