-- Reference result of the job of the same name, over the raw extracts.
SELECT CAST(transaction_date AS DATE) AS transaction_day,
       CASE WHEN card_channel IS NULL THEN NULL ELSE CASE card_channel
            WHEN 'MB' THEN 'Mobile Banking' WHEN 'IB' THEN 'Internet Banking'
            WHEN 'ATM' THEN 'Giao dịch qua ATM' WHEN 'TL' THEN 'Giao dịch tại quầy'
            WHEN 'POS' THEN 'Giao dịch thẻ tại quầy thanh toán' WHEN 'VTK' THEN 'Vay/ Tiết kiệm'
            WHEN 'OTHER' THEN 'Kênh khác' ELSE 'Không xác định' END END AS channel_name,
       card_service_type AS service_type, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(30,2)) AS amount
FROM (SELECT * FROM card_transactions
      QUALIFY row_number() OVER (PARTITION BY card_transaction_id ORDER BY loaded_at) = 1)
GROUP BY 1, 2, 3
