-- Reference result of the job of the same name, over the raw extracts.
WITH known AS (
    SELECT DISTINCT customer_id FROM customers
    WHERE extract_date = DATE '2026-03-03' AND customer_id IS NOT NULL
)
SELECT DISTINCT 'payment' AS account_kind, account_payment_id AS account_id, customer_id
FROM payment_accounts
WHERE extract_date = DATE '2026-03-03'
  AND (customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM known))
UNION
SELECT DISTINCT 'deposit', deposit_id, customer_id
FROM deposit_accounts
WHERE extract_date = DATE '2026-03-03'
  AND (customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM known))
