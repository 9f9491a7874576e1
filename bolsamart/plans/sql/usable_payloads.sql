SELECT fetch_id, fetched_at, fetched_at::DATE AS day, page_no,
       json_extract(body, '$.stocks[*]') AS elements
FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM quote_payloads)
WHERE http_status < 400 AND json_type(body, '$.stocks') = 'ARRAY'
