-- uses: page_grids
SELECT * FROM page_grids
QUALIFY row_number() OVER (PARTITION BY day, page_no ORDER BY fetched_at DESC, fetch_id DESC) = 1
