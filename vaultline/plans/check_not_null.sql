-- Reference result of the job of the same name, over the raw extracts.
SELECT extract_date, count(*) AS failures
FROM customers
WHERE customer_id IS NULL
GROUP BY extract_date
