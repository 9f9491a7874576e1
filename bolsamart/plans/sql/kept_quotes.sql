SELECT *, stock AS ticker, _extracted_date::DATE AS day
FROM bronze_quotes
QUALIFY ticker IS NULL OR run_no = min(run_no) OVER (PARTITION BY ticker, day)
