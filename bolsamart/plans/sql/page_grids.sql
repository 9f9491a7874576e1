-- The cell texts of each successful fetch's first table. Covers flat tables and common entities.
WITH visible AS (
    SELECT *, regexp_replace(html, '(?s)<!--.*?-->', '', 'g') AS markup
    FROM fundamentals_pages
    WHERE http_status < 400
)
SELECT fetch_id, fetched_at, fetched_at::DATE AS day, page_no,
       list_transform(
           regexp_split_to_array(
               regexp_extract(markup, '(?is)<table[^>]*>(.*?)(</?table|$)', 1),
               '(?i)<tr[^>]*>')[2:],
           lambda line: list_transform(
               regexp_split_to_array(line, '(?i)<t[dh](\s[^>]*)?>')[2:],
               lambda cell: regexp_replace(cell, '<[^>]*>', '', 'g')
                   .replace('&nbsp;', chr(160)).replace('&ccedil;', 'ç').replace('&atilde;', 'ã')
                   .replace('&#237;', 'í').replace('&amp;', '&')
                   .regexp_replace('^[\s\xA0]+|[\s\xA0]+$', '', 'g'))) AS grid,
       list_transform(coalesce(grid[1], []), lambda cell: translate(lower(cell), ' /.', '__'))
           AS headers
FROM visible
WHERE regexp_matches(markup, '(?i)<table[\s>]')
