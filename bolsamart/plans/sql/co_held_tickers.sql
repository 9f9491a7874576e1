-- uses: moves
WITH held AS (
    SELECT usuario_id, ticker, count(*) OVER (PARTITION BY ticker) AS holders
    FROM moves
    GROUP BY usuario_id, ticker
    HAVING sum(change) > 0
), pairs AS (
    SELECT a.ticker, b.ticker AS other_ticker, count(*) AS common,
           count(*) * (SELECT count(DISTINCT usuario_id) FROM held) / (a.holders * b.holders)
               AS lift
    FROM held AS a JOIN held AS b ON a.usuario_id = b.usuario_id AND a.ticker != b.ticker
    GROUP BY a.ticker, b.ticker, a.holders, b.holders
    HAVING common >= 3
)
SELECT ticker, (rank() OVER (PARTITION BY ticker ORDER BY common DESC, other_ticker))::INT AS place,
       other_ticker, common, lift
FROM pairs
QUALIFY place <= 5
