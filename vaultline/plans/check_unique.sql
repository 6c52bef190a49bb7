-- Reference result of the job of the same name, over the raw extracts.
SELECT customer_id, count(*) AS occurrences
FROM customers
WHERE extract_date = DATE '2026-03-03' AND customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) > 1
