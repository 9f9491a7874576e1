SELECT day, lag(day) OVER (ORDER BY day) AS previous_day
FROM (SELECT DISTINCT _extracted_date::DATE AS day FROM bronze_quotes)
