-- uses: prices
SELECT ticker, date_trunc('week', day)::DATE AS week_start, weekofyear(day)::INT AS semana,
       arg_min(close, day) AS first_close, arg_max(close, day) AS last_close, max(close) AS high,
       min(close) AS low, count(*) AS days, sum(volume)::BIGINT AS volume
FROM prices
GROUP BY ALL
