-- uses: usable_payloads
SELECT day, member.key AS field,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS occurrences,
       member.key IN ('stock', 'name', 'close', 'change', 'volume', 'market_cap', 'logo', 'sector',
                      'type') AS expected
FROM (SELECT day, unnest(elements) AS element FROM usable_payloads), json_each(element) AS member
WHERE json_type(element) = 'OBJECT'
GROUP BY ALL
