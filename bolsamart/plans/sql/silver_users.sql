SELECT id, nome, email, _extracted_date::DATE AS extracted_date
FROM bronze_users
QUALIFY count(id) OVER (PARTITION BY id) = 1 AND count(email) OVER (PARTITION BY email) <= 1
