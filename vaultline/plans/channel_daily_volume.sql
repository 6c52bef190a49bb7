-- Reference result of the job of the same name, over the raw extracts.
    SELECT dtf_day_id, CASE channel WHEN 'MB' THEN 'Mobile Banking' WHEN 'IB' THEN 'Internet Banking'
                  WHEN 'ATM' THEN 'Giao dịch qua ATM' WHEN 'TL' THEN 'Giao dịch tại quầy'
                  WHEN 'POS' THEN 'Giao dịch thẻ tại quầy thanh toán' WHEN 'VTK' THEN 'Vay/ Tiết kiệm'
                  WHEN 'OTHER' THEN 'Kênh khác' ELSE 'Không xác định' END AS channel_name, count(*) AS transfers,
           CAST(sum(amount) AS DECIMAL(30,2)) AS amount
    FROM (SELECT CAST(booking_date AS DATE) AS dtf_day_id, *
FROM funds_transfers
WHERE service_type IS NOT NULL AND service_name IS NOT NULL AND channel IS NOT NULL
  AND service_detail IS NOT NULL
  AND CAST(booking_date AS DATE) BETWEEN DATE '2026-02-23' AND DATE '2026-03-04')
    GROUP BY 1, 2
