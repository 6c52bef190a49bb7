-- Reference result of the job of the same name, over the raw extracts.
WITH latest AS (
    SELECT DISTINCT * FROM funds_transfers
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY transaction_id)),
rated AS (
    SELECT CAST(booking_date AS DATE) AS booking_day, upper(ccy) AS currency_code, status, amount,
           coalesce(
               (SELECT arg_max(exchange_rate, extract_date) FROM currencies
                WHERE currency_code = upper(t.ccy) AND exchange_rate IS NOT NULL
                  AND extract_date <= CAST(t.booking_date AS DATE)),
               (SELECT arg_min(exchange_rate, extract_date) FROM currencies
                WHERE currency_code = upper(t.ccy) AND exchange_rate IS NOT NULL)) AS rate
    FROM latest t)
SELECT booking_day, currency_code, status, count(*) AS transfers, CAST(sum(amount) AS DECIMAL(30,2)) AS amount,
       CAST(sum(round(CAST(amount AS DECIMAL(20,2)) * CAST(rate AS DECIMAL(17,6)), 2)) AS DECIMAL(38,2)) AS amount_vnd
FROM rated GROUP BY 1, 2, 3
