-- uses: valued_positions, quote_days, first_quotes
WITH holdings AS (FROM valued_positions WHERE market_value > 0),
scenarios AS (SELECT day FROM quote_days WHERE isodow(day) <= 5),
outcomes AS (
    SELECT usuario_id, sum(market_value * greatest(1 + coalesce(q.change, 0) / 100, 0)) AS outcome
    FROM holdings h CROSS JOIN scenarios s
    LEFT JOIN first_quotes q ON q.ticker = h.ticker AND q.day = s.day
    GROUP BY usuario_id, s.day
    QUALIFY row_number() OVER (PARTITION BY usuario_id ORDER BY outcome)
        <= (SELECT ceil(count(*) / 20) FROM scenarios))
FROM (SELECT usuario_id, count(*) AS holdings, sum(market_value) AS market_value
      FROM holdings GROUP BY ALL)
LEFT JOIN (SELECT usuario_id, min(outcome) AS worst_value, max(outcome) AS value_95,
                  avg(outcome) AS tail_value
           FROM outcomes GROUP BY ALL) USING (usuario_id)
