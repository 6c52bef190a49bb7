-- Reference result of the job of the same name, over the raw extracts.
WITH prev AS (
    SELECT DISTINCT deposit_id, customer_id, deposit_type, deposit_term, maturity_date,
                    opening_branch, created, updated
    FROM deposit_accounts WHERE extract_date = DATE '2026-03-03' AND deposit_id IS NOT NULL
), cur AS (
    SELECT DISTINCT deposit_id, customer_id, deposit_type, deposit_term, maturity_date,
                    opening_branch, created, updated
    FROM deposit_accounts WHERE extract_date = DATE '2026-03-04' AND deposit_id IS NOT NULL
)
SELECT coalesce(p.deposit_id, c.deposit_id) AS deposit_id,
       CASE WHEN p.deposit_id IS NULL THEN 'new'
            WHEN c.deposit_id IS NULL THEN 'deleted'
            WHEN (p.customer_id, p.deposit_type, p.deposit_term, p.maturity_date, p.opening_branch,
                  p.created, p.updated)
                 IS NOT DISTINCT FROM
                 (c.customer_id, c.deposit_type, c.deposit_term, c.maturity_date, c.opening_branch,
                  c.created, c.updated) THEN 'unchanged'
            ELSE 'changed' END AS change_class
FROM prev p FULL OUTER JOIN cur c ON p.deposit_id = c.deposit_id
