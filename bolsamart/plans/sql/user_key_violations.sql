SELECT 'null_id' AS rule, '' AS key_value, count(*) AS row_count
FROM bronze_users WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'duplicate_id', id::VARCHAR, count(*) FROM bronze_users GROUP BY id HAVING count(id) > 1
UNION ALL
SELECT 'duplicate_email', email, count(*) FROM bronze_users GROUP BY email HAVING count(email) > 1
