-- uses: page_grids, expected_headers
WITH compared AS (SELECT *, (FROM expected_headers) AS expected FROM page_grids)
SELECT fetch_id, header, day,
       CASE WHEN NOT list_contains(headers, header) THEN 'missing'
            WHEN NOT list_contains(expected, header) THEN 'unexpected'
            WHEN len(list_filter(headers, lambda other: other = header)) > 1 THEN 'repeated'
       END AS problem
FROM (SELECT *, unnest(list_distinct(headers || expected)) AS header FROM compared)
WHERE problem IS NOT NULL
