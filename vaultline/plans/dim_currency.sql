-- Reference result of the job of the same name, over the raw extracts.
WITH days AS (
    SELECT d, row_number() OVER (ORDER BY d) AS i
    FROM (SELECT DISTINCT extract_date AS d FROM branches
          UNION SELECT DISTINCT extract_date FROM customers)
),
stg_currency AS (
    SELECT DISTINCT days.d, ccy AS currency_code, CAST(NULL AS VARCHAR) AS currency_name,
           CAST(NULL AS DECIMAL(18,6)) AS exchange_rate, CAST(NULL AS DATE) AS last_updated
    FROM funds_transfers JOIN days ON CAST(booking_date AS DATE) = days.d
    WHERE ccy IS NOT NULL
),
run_currency AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_currency p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.currency_code = s.currency_code AND p.currency_name IS NOT DISTINCT FROM s.currency_name AND p.exchange_rate IS NOT DISTINCT FROM s.exchange_rate AND p.last_updated IS NOT DISTINCT FROM s.last_updated)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.currency_code ORDER BY days.i) AS run
    FROM stg_currency s JOIN days ON days.d = s.d
),
dim_currency AS (
    SELECT row_number() OVER (ORDER BY first_i, currency_code) AS dim_currency_id, currency_code, currency_name, exchange_rate, last_updated,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT currency_code, run, min(i) AS first_i, max(i) AS last_i, min(currency_name) AS currency_name, min(exchange_rate) AS exchange_rate, min(last_updated) AS last_updated
          FROM run_currency GROUP BY currency_code, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_currency AS (
    SELECT days.d, v.currency_code AS k, v.dim_currency_id AS sk
    FROM dim_currency v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
)
SELECT dim_currency_id, currency_code, currency_name, exchange_rate, last_updated, dtf_start_date, dtf_end_date, dtf_current_flag FROM dim_currency
