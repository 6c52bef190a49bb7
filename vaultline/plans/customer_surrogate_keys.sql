-- Reference result of the job of the same name, over the raw extracts.
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS seq
FROM (SELECT DISTINCT customer_id FROM customers
      WHERE extract_date = DATE '2026-03-04' AND customer_id IS NOT NULL)
