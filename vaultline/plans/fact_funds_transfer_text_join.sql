-- Reference result of the job of the same name, over the raw extracts.
WITH sd AS (
    SELECT 'SD' || CASE WHEN n < 10 THEN lpad(CAST(n AS VARCHAR), 2, '0') ELSE CAST(n AS VARCHAR) END
             AS service_detail_code,
           service_name_code, service_detail
    FROM (SELECT service_name_code, service_detail,
                 row_number() OVER (ORDER BY service_name_code, service_detail NULLS FIRST) AS n
          FROM (SELECT 'FT_' || service_name AS service_name_code, service_detail
                FROM funds_transfers WHERE service_name IS NOT NULL
                UNION
                SELECT 'C_' || card_service_name, card_service_detail
                FROM card_transactions WHERE card_service_name IS NOT NULL))
)
SELECT DATE '2026-03-03' AS dtf_day_id, f.transaction_id, f.ref_id, f.service_type, f.channel, f.service_name, f.service_detail, f.amount, f.ccy, f.fee_amount, f.description, f.booking_date, f.status, f.from_account, f.to_account
FROM funds_transfers f JOIN sd ON sd.service_detail = f.service_detail
WHERE CAST(f.booking_date AS DATE) = DATE '2026-03-03'
  AND f.service_type IS NOT NULL AND f.service_name IS NOT NULL AND f.channel IS NOT NULL
  AND f.service_detail IS NOT NULL
