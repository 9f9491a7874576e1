-- uses: winning_pages, expected_headers
WITH lines AS (
    SELECT day, page_no, headers, (FROM expected_headers) AS expected, unnest(grid[2:]) AS cells,
           generate_subscripts(grid[2:], 1) AS row_no
    FROM winning_pages
), ordered AS (
    SELECT day, page_no, row_no,
           list_transform(expected, lambda name: nullif(cells[list_position(headers, name)], '')) t,
           list_transform(t, lambda cell: TRY_CAST(replace(regexp_extract(
               replace(cell, '.', ''), '^[+-]?[0-9]+(,[0-9]+)?$'), ',', '.') AS DOUBLE)) AS n
    FROM lines
)
SELECT day AS extracted_date, page_no, row_no::INT AS row_no, t[1] AS papel, n[2] AS cotacao,
       n[3] AS p_l, n[4] AS p_vp, n[5] AS psr, t[6] AS divyield, n[7] AS p_ativo, n[8] AS p_capgiro,
       n[9] AS p_ebit, n[10] AS p_ativ_circliq, n[11] AS ev_ebit, n[12] AS ev_ebitda,
       t[13] AS mrg_ebit, t[14] AS mrg_liq, n[15] AS liq_corr, t[16] AS roic, t[17] AS roe,
       n[18] AS liq2meses, n[19] AS patrim_liq, n[20] AS divbrut__patrim, t[21] AS cresc_rec5a
FROM ordered
