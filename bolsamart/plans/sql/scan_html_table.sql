-- uses: page_grids
WITH lines AS (
    SELECT fetch_id, day, headers, generate_subscripts(grid[2:], 1)::INT AS row_no,
           unnest(grid[2:]) AS cells
    FROM page_grids
)
SELECT fetch_id, day, row_no, column_no, headers[column_no] AS header, cells[column_no] AS text
FROM (SELECT *, generate_subscripts(cells, 1)::INT AS column_no FROM lines)
