-- uses: scan_json_records
SELECT day AS extracted_date, * EXCLUDE (fetch_id, fetched_at, day)
FROM scan_json_records
WHERE fetch_id IN (
    SELECT last(fetch_id ORDER BY fetched_at, fetch_id) FROM usable_payloads GROUP BY day, page_no)
