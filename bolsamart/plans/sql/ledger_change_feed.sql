-- uses: extract_workbook_trades
WITH old AS (
    FROM bronze_trades WHERE usuario_id IN (
        SELECT usuario_id FROM workbook_sheets
        WHERE content IS NOT NULL AND usuario_id IN (SELECT id FROM bronze_users))),
entries AS (
    SELECT usuario_id, tipo_ativo, ticker, data_movimentacao, quantidade, tipo_acao,
           tipo_negociacao, count(line_id) AS old_lines, count(row_no) AS new_lines
    FROM (FROM old UNION ALL BY NAME FROM extract_workbook_trades)
    GROUP BY ALL)
SELECT entries.*, CASE WHEN new_lines > old_lines THEN 'added' ELSE 'removed' END AS action,
       coalesce(data_movimentacao < landed_on, false) AS backdated
FROM entries
LEFT JOIN (SELECT usuario_id, max(_extracted_date::DATE) AS landed_on FROM old GROUP BY ALL)
    USING (usuario_id)
WHERE old_lines <> new_lines
