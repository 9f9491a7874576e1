-- uses: extract_workbook_trades
SELECT * FROM extract_workbook_trades
UNION ALL
SELECT usuario_id, (row_number() OVER (PARTITION BY usuario_id ORDER BY line_id))::INT, tipo_ativo,
       ticker, data_movimentacao, quantidade, tipo_acao, tipo_negociacao, _extracted_date::DATE
FROM bronze_trades
WHERE usuario_id NOT IN (
    SELECT usuario_id FROM workbook_sheets
    WHERE content IS NOT NULL AND usuario_id IN (SELECT id FROM bronze_users))
