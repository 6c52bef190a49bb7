-- Reference result of the job of the same name, over the raw extracts.
WITH payment AS (SELECT DISTINCT * FROM payment_accounts WHERE extract_date = DATE '2026-03-03'),
p AS (SELECT customer_id, count(*) AS n, sum(account_balance) AS v FROM payment GROUP BY 1),
d AS (SELECT customer_id, count(*) AS n, sum(balance) AS v
      FROM (SELECT DISTINCT * FROM deposit_accounts WHERE extract_date = DATE '2026-03-03') GROUP BY 1),
c AS (SELECT p.customer_id, count(*) AS n
      FROM (SELECT DISTINCT * FROM cards WHERE extract_date = DATE '2026-03-03') k
      JOIN payment p USING (account_payment_id) GROUP BY 1),
l AS (SELECT customer_id, count(*) AS n, sum(outstanding_balance) AS v
      FROM (SELECT DISTINCT * FROM loans WHERE extract_date = DATE '2026-03-03') GROUP BY 1),
s AS (SELECT customer_id, count(*) AS n, sum(market_value) AS v
      FROM (SELECT DISTINCT * FROM securities WHERE extract_date = DATE '2026-03-03') GROUP BY 1)
SELECT customer_id, coalesce(p.n, 0) AS payment_accounts, CAST(coalesce(p.v, 0) AS DECIMAL(30,2)) AS payment_balance,
       coalesce(d.n, 0) AS deposits, CAST(coalesce(d.v, 0) AS DECIMAL(30,2)) AS deposit_balance,
       coalesce(c.n, 0) AS cards, coalesce(l.n, 0) AS loans,
       CAST(coalesce(l.v, 0) AS DECIMAL(30,2)) AS loan_outstanding, coalesce(s.n, 0) AS securities,
       CAST(coalesce(s.v, 0) AS DECIMAL(30,2)) AS securities_value
FROM (SELECT DISTINCT customer_id FROM customers
      WHERE extract_date = DATE '2026-03-03' AND customer_id IS NOT NULL)
LEFT JOIN p USING (customer_id) LEFT JOIN d USING (customer_id) LEFT JOIN c USING (customer_id)
LEFT JOIN l USING (customer_id) LEFT JOIN s USING (customer_id)
