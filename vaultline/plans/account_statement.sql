-- Reference result of the job of the same name, over the raw extracts.
WITH latest AS (
    SELECT DISTINCT * FROM funds_transfers
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY transaction_id)),
entries AS (
    SELECT from_account AS account_id, upper(ccy) AS currency_code, transaction_id, booking_date,
           'D' AS direction, to_account AS counterparty, -amount AS amount
    FROM latest WHERE status = 'SUCCESS' AND from_account IS NOT NULL
    UNION ALL
    SELECT to_account, upper(ccy), transaction_id, booking_date, 'C', from_account, amount
    FROM latest WHERE status = 'SUCCESS' AND to_account IS NOT NULL)
SELECT account_id, currency_code, row_number() OVER w AS entry_no, transaction_id, booking_date, direction,
       counterparty, CAST(amount AS DECIMAL(20,2)) AS amount, CAST(sum(amount) OVER w AS DECIMAL(30,2)) AS running_total
FROM entries
WINDOW w AS (PARTITION BY account_id, currency_code ORDER BY booking_date, transaction_id, direction DESC
             ROWS UNBOUNDED PRECEDING)
