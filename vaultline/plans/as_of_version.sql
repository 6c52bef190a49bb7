-- Reference result of the job of the same name, over the raw extracts.
SELECT * FROM payment_dues
WHERE extract_date IN (SELECT DISTINCT extract_date FROM payment_dues ORDER BY 1 LIMIT 2)
