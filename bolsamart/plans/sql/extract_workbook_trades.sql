-- uses: sheet_cells
SELECT usuario_id, row_no, t[1] AS tipo_ativo, t[2] AS ticker,
       TRY_CAST(regexp_extract(t[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS data_movimentacao,
       TRY_CAST(round_even(TRY_CAST(regexp_extract(t[4], '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE), 0)
                AS INT) AS quantidade,
       t[5] AS tipo_acao, t[6] AS tipo_negociacao, DATE '2025-03-31' AS extracted_date
FROM sheet_cells
