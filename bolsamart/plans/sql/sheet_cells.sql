-- The listed users' sheet lines, with the six trade fields as the list of texts `t`.
WITH sheets AS (
    SELECT usuario_id,
           list_transform(
               regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+'),
               lambda line: list_transform(
                   regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1),
                   lambda cell: CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"')
                                     ELSE cell END)) AS grid
    FROM workbook_sheets
    WHERE usuario_id IN (SELECT id FROM bronze_users)
), lines AS (
    SELECT usuario_id, grid[1] AS headers, unnest(grid[2:]) AS cells,
           generate_subscripts(grid[2:], 1)::INT AS row_no
    FROM sheets
)
SELECT usuario_id, row_no,
       list_transform(
           ['tipo_ativo', 'ticker', 'data_movimentacao', 'quantidade', 'tipo_acao',
            'tipo_negociacao'],
           lambda wanted: nullif(cells[list_position(headers, wanted)], '')) AS t
FROM lines
