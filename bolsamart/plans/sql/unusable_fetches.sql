-- uses: page_grids, usable_payloads
SELECT 'fundamentals' AS source, fetch_id, fetched_at, fetched_at::DATE AS day, page_no,
       http_status,
       CASE WHEN http_status < 400 THEN 'no_table' ELSE 'failed_request' END AS problem
FROM fundamentals_pages ANTI JOIN page_grids USING (fetch_id)
UNION ALL
SELECT 'quotes', fetch_id, fetched_at, fetched_at::DATE, page_no, http_status,
       CASE WHEN http_status < 400 AND json_valid(body) THEN 'no_stocks_array'
            WHEN http_status < 400 THEN 'unparsable_body' ELSE 'failed_request' END
FROM quote_payloads ANTI JOIN usable_payloads USING (fetch_id)
