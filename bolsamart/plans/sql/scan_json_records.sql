-- uses: usable_payloads
WITH members AS (
    SELECT * EXCLUDE (elements), generate_subscripts(elements, 1)::INT AS row_no,
           json_extract(unnest(elements), ['$.stock', '$.name', '$.close', '$.change', '$.volume',
                                           '$.market_cap', '$.logo', '$.sector', '$.type']) AS found
    FROM usable_payloads
), typed AS (
    SELECT *,
           list_transform(found, lambda v: CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END)
               AS t,
           list_transform(found, lambda v:
               CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN v::VARCHAR END) AS n
    FROM members
)
SELECT fetch_id, fetched_at, day, page_no, row_no, t[1] AS stock, t[2] AS name,
       n[3]::DOUBLE AS close, n[4]::DOUBLE AS change,
       CASE WHEN regexp_full_match(n[5], '-?[0-9]+') THEN TRY_CAST(n[5] AS BIGINT)
            ELSE TRY_CAST(round_even(n[5]::DOUBLE, 0) AS BIGINT) END AS volume,
       n[6]::DOUBLE AS market_cap, t[7] AS logo, t[8] AS sector, t[9] AS type
FROM typed
