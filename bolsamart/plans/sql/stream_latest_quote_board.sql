-- uses: scan_json_records
SELECT stock AS ticker, day, fetch_id, close, change,
       count(*) OVER (PARTITION BY stock) AS observations
FROM scan_json_records
WHERE stock IS NOT NULL AND close > 0
QUALIFY rank() OVER (PARTITION BY stock ORDER BY fetched_at DESC, fetch_id DESC, row_no DESC) = 1
