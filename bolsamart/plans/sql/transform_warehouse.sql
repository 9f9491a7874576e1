-- uses: gold_dim_date, gold_dim_assets, gold_dim_users, gold_fact_opportunities, gold_fact_trades
SELECT * REPLACE (coalesce(max_id, 0) AS max_id) FROM (
    SELECT 'silver', 'tempo', count(*), max(id) FROM silver_calendar
    UNION ALL SELECT 'silver', 'usuarios', count(*), max(id) FROM silver_users
    UNION ALL SELECT 'silver', 'negociacoes', count(*), max(id) FROM silver_trades
    UNION ALL SELECT 'silver', 'quotes', count(*), max(id) FROM silver_quotes
    UNION ALL SELECT 'silver', 'fundamentals', count(*), max(id) FROM silver_fundamentals
    UNION ALL SELECT 'gold', 'dim_tempo', count(*), max(id) FROM gold_dim_date
    UNION ALL SELECT 'gold', 'dim_acoes', count(*), max(id) FROM gold_dim_assets
    UNION ALL SELECT 'gold', 'dim_tipo', count(*), max(id) FROM gold_dim_trade_types
    UNION ALL SELECT 'gold', 'dim_usuarios', count(*), max(id) FROM gold_dim_users
    UNION ALL SELECT 'gold', 'fact_indicadores', count(*), max(id) FROM gold_fact_indicators
    UNION ALL SELECT 'gold', 'fact_oportunidades', count(*), max(id) FROM gold_fact_opportunities
    UNION ALL SELECT 'gold', 'fact_negociacoes', count(*), max(id) FROM gold_fact_trades
) AS sizes(layer, table_name, row_count, max_id)
