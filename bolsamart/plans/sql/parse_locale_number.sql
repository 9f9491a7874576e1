-- uses: scan_html_table
WITH numbers AS (
    SELECT *, TRY_CAST(replace(regexp_extract(
        replace(text, '.', ''), '^[+-]?[0-9]+(,[0-9]+)?$'), ',', '.') AS DOUBLE) AS number
    FROM scan_html_table
    WHERE header IN ('cotação', 'p_l', 'p_vp', 'psr', 'p_ativo', 'p_capgiro', 'p_ebit',
                     'p_ativ_circliq', 'ev_ebit', 'ev_ebitda', 'liq_corr', 'liq2meses',
                     'patrim_líq', 'dívbrut__patrim')
)
SELECT day, header, count(*) AS cells, count(*) FILTER (text = '') AS blank,
       cells - blank - count(number) AS unreadable, min(number) AS lowest, max(number) AS highest
FROM numbers
GROUP BY day, header
