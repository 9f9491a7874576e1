-- uses: silver_quotes
WITH newest AS (SELECT max((_extracted_date::DATE, run_no)) AS file FROM bronze_quotes)
SELECT * FROM silver_quotes
WHERE id > (SELECT count(*) FROM kept_quotes WHERE (day, run_no) < (SELECT file FROM newest))
