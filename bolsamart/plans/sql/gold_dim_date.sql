-- uses: silver_calendar
SELECT *, year(data) AS ano, month(data) AS mes, day(data) AS dia, weekofyear(data) AS semana,
       quarter(data) AS trimestre, ((month(data) + 5) // 6)::INT AS semestre,
       data::VARCHAR AS data_str
FROM silver_calendar
