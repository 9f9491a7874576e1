WITH member AS (SELECT tipo_ativo, tipo_acao, tipo_negociacao FROM bronze_trades GROUP BY ALL)
SELECT rank() OVER (ORDER BY member) AS id, * FROM member
