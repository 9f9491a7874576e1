-- uses: screened_days
WITH grid AS (
    SELECT *, unnest([5, 10, 15]) AS min_roic_pct
    FROM (SELECT *, unnest([75, 100, 150]) AS max_p_vp_pct
          FROM (SELECT unnest([10000, 100000, 1000000]) AS min_liquidity))
)
SELECT grid.*, count(ticker) AS hits, count(DISTINCT ticker) AS tickers, count(DISTINCT day) AS days
FROM grid LEFT JOIN (FROM screened_days WHERE rules[2] AND rules[3] AND rules[6] AND rules[7])
  ON liq2meses > min_liquidity AND p_vp < max_p_vp_pct / 100 AND roic > min_roic_pct / 100
GROUP BY ALL
