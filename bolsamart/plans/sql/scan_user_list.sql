SELECT id, nome, email, DATE '2025-03-31' AS extracted_date FROM bronze_users
