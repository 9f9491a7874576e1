-- uses: valued_positions
SELECT * EXCLUDE (sector),
       CASE WHEN market_value > 0 THEN market_value
           / sum(market_value) FILTER (market_value > 0) OVER (PARTITION BY usuario_id) END
               AS weight
FROM valued_positions
