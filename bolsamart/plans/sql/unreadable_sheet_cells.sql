-- uses: extract_workbook_trades
WITH lines AS (SELECT * FROM sheet_cells JOIN extract_workbook_trades USING (usuario_id, row_no))
SELECT usuario_id, row_no, 'data_movimentacao' AS column_name, t[3] AS raw_value
FROM lines WHERE t[3] IS NOT NULL AND data_movimentacao IS NULL
UNION ALL
SELECT usuario_id, row_no, 'quantidade', t[4] FROM lines
WHERE t[4] IS NOT NULL AND quantidade IS NULL
