-- Reference result of the job of the same name, over the raw extracts.
SELECT * FROM customers WHERE extract_date = DATE '2026-03-03'
