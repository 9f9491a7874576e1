WITH lines AS (
    SELECT 'fundamentals' AS source, _extracted_date::DATE AS day, run_no, papel AS ticker
    FROM bronze_fundamentals
    UNION ALL
    SELECT 'quotes', _extracted_date::DATE, run_no, stock FROM bronze_quotes
), judged AS (
    SELECT *, ticker IS NULL OR run_no = min(run_no) OVER (PARTITION BY source, day, ticker) AS kept
    FROM lines
), files AS (
    SELECT source, day, run_no, count(*) AS landed, count(*) FILTER (kept) AS appended,
           count(*) FILTER (NOT kept) AS skipped, count(*) - count(ticker) AS null_tickers
    FROM judged
    GROUP BY ALL
)
SELECT *, (sum(appended) OVER so_far - appended)::BIGINT AS max_id_before,
       (sum(appended) OVER so_far)::BIGINT AS max_id_after
FROM files
WINDOW so_far AS (PARTITION BY source ORDER BY day, run_no)
