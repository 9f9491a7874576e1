-- uses: screened_days
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY day ORDER BY ev_ebit) AS cheap_rank,
           rank() OVER (PARTITION BY day ORDER BY roic DESC) AS quality_rank
    FROM screened_days
    WHERE passes
)
SELECT day, (rank() OVER (PARTITION BY day ORDER BY cheap_rank + quality_rank, ticker))::INT
           AS place,
       ticker, cheap_rank, quality_rank, ev_ebit, roic
FROM ranked
QUALIFY place <= 10
