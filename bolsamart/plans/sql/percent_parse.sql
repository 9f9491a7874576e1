WITH cells AS (
    SELECT unnest([divyield, mrg_ebit, mrg_liq, roic, roe, cresc_rec5a]) AS text
    FROM bronze_fundamentals
), counted AS (
    SELECT text, count(*) AS cells, regexp_replace(text, '[.%]', '', 'g') AS bare
    FROM cells
    WHERE text IS NOT NULL
    GROUP BY text
)
SELECT text, cells,
       CASE WHEN regexp_full_match(bare, ' *[+-]?[0-9]+(,[0-9]+)? *')
            THEN replace(bare, ',', '.')::FLOAT / 100 END AS fraction
FROM counted
