-- uses: transform_warehouse
WITH layout(table_name, column_names) AS (VALUES
    ('dim_tempo', 'id,data,ano,mes,dia,semana,trimestre,semestre,data_str'),
    ('dim_acoes', 'id,ticker,name,logo,sector,type'),
    ('dim_tipo', 'id,tipo_ativo,tipo_acao,tipo_negociacao'),
    ('dim_usuarios', 'id,nome,email'),
    ('fact_oportunidades',
     'id,tempo_id,acao_id,ticker,cotacao,p_vp,dividend_yield,ev_ebit,roic,p_l'),
    ('fact_indicadores', 'id,tempo_id,acao_id,ticker,cotacao,p_vp,dividend_yield,ev_ebit,roic,p_l,'
                         || 'liquidez_2_meses,cres_rec_5a'),
    ('fact_negociacoes',
     'id,usuario_id,acao_id,tempo_id,tipo_id,ticker,quantidade,valor_total,cotacao,'
                         || 'p_vp,dividend_yield,ev_ebit,roic,p_l,liquidez_2_meses,cres_rec_5a')
)
SELECT table_name, row_count, row_count AS distinct_ids, column_names
FROM transform_warehouse JOIN layout USING (table_name)
