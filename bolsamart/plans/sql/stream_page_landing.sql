-- uses: winning_pages
SELECT day, page_no, fetch_id, len(grid[2:]) AS row_count,
       len(list_distinct(list_transform(
           grid[2:], lambda cells: nullif(cells[list_position(headers, 'papel')], '')))) AS tickers
FROM winning_pages
