-- uses: page_grids, expected_headers
SELECT raw_header, header, count(*) AS occurrences, min(day) AS first_day, max(day) AS last_day,
       list_contains((FROM expected_headers), header) AS expected
FROM (SELECT day, unnest(grid[1]) AS raw_header, unnest(headers) AS header FROM page_grids)
GROUP BY raw_header, header
