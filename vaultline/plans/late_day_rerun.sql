-- Reference result of the job of the same name, over the raw extracts.
    SELECT dtf_day_id,
           count(*) FILTER (WHERE loaded_at < CAST(dtf_day_id + INTERVAL 1 DAY AS TIMESTAMP)) AS rows_before,
           count(*) AS rows_after
    FROM (SELECT CAST(booking_date AS DATE) AS dtf_day_id, *
FROM funds_transfers
WHERE service_type IS NOT NULL AND service_name IS NOT NULL AND channel IS NOT NULL
  AND service_detail IS NOT NULL
  AND CAST(booking_date AS DATE) BETWEEN DATE '2026-02-23' AND DATE '2026-03-04')
    GROUP BY dtf_day_id
    HAVING rows_before <> rows_after
