-- Reference result of the job of the same name, over the raw extracts.
WITH t AS (SELECT DISTINCT * FROM payment_accounts WHERE extract_date = DATE '2026-03-03'),
     s AS (SELECT DISTINCT * FROM payment_accounts WHERE extract_date = DATE '2026-03-04')
SELECT s.account_payment_id, s.customer_id, s.account_name, s.account_balance, s.account_status,
       s.opening_branch, t.open_date, s.updated_at, s.extract_date
FROM t JOIN s ON t.account_payment_id = s.account_payment_id
UNION ALL
SELECT * FROM s WHERE account_payment_id IS NULL
   OR account_payment_id NOT IN (SELECT account_payment_id FROM t WHERE account_payment_id IS NOT NULL)
UNION ALL
SELECT * FROM t WHERE account_payment_id IS NULL
   OR account_payment_id NOT IN (SELECT account_payment_id FROM s WHERE account_payment_id IS NOT NULL)
