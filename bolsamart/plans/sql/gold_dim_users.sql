-- uses: silver_users
WITH member AS (SELECT nome, email FROM silver_users GROUP BY ALL)
SELECT rank() OVER (ORDER BY member) AS id, * FROM member
