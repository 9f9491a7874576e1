-- uses: moves
WITH bought AS (
    SELECT usuario_id, ticker, count(*) OVER (PARTITION BY usuario_id) AS size
    FROM moves
    WHERE NOT is_sale
    GROUP BY usuario_id, ticker
    QUALIFY size >= 5
)
SELECT a.usuario_id AS user_a, b.usuario_id AS user_b, count(*) AS common,
       a.size + b.size - count(*) AS combined
FROM bought AS a JOIN bought AS b ON a.ticker = b.ticker AND a.usuario_id < b.usuario_id
GROUP BY user_a, user_b, a.size, b.size
HAVING 5 * common >= 4 * combined
