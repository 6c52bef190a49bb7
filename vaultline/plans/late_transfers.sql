-- Reference result of the job of the same name, over the raw extracts.
SELECT DISTINCT transaction_id, loaded_at, CAST(booking_date AS DATE) AS booking_day,
       CAST(date_diff('day', CAST(booking_date AS DATE), CAST(loaded_at AS DATE)) AS INTEGER) AS days_late
FROM funds_transfers
WHERE CAST(loaded_at AS DATE) > CAST(booking_date AS DATE)
