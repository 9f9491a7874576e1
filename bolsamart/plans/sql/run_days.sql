SELECT _extracted_date::DATE AS day FROM bronze_fundamentals
UNION
SELECT _extracted_date::DATE FROM bronze_quotes
