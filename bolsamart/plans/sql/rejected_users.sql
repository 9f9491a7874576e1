SELECT id, nome, email,
       concat_ws(',', CASE WHEN id IS NULL THEN 'null_id' END,
                 CASE WHEN count(id) OVER (PARTITION BY id) > 1 THEN 'duplicate_id' END,
                 CASE WHEN count(email) OVER (PARTITION BY email) > 1 THEN 'duplicate_email' END)
                     AS reason
FROM bronze_users
QUALIFY reason != ''
