-- Reference result of the job of the same name, over the raw extracts.
WITH days AS (
    SELECT d, row_number() OVER (ORDER BY d) AS i
    FROM (SELECT DISTINCT extract_date AS d FROM branches
          UNION SELECT DISTINCT extract_date FROM customers)
),
stg_channel AS (
    SELECT days.d, p || v AS channel_code,
           CASE v WHEN 'MB' THEN 'Mobile Banking' WHEN 'IB' THEN 'Internet Banking'
                  WHEN 'ATM' THEN 'Giao dịch qua ATM' WHEN 'TL' THEN 'Giao dịch tại quầy'
                  WHEN 'POS' THEN 'Giao dịch thẻ tại quầy thanh toán' WHEN 'VTK' THEN 'Vay/ Tiết kiệm'
                  WHEN 'OTHER' THEN 'Kênh khác' ELSE 'Không xác định' END AS channel_name
    FROM (SELECT channel AS v, 'FT_' AS p, 'F' AS u FROM funds_transfers WHERE channel IS NOT NULL
    UNION
    SELECT card_channel, 'C_', 'C' FROM card_transactions WHERE card_channel IS NOT NULL) codes CROSS JOIN days
),
run_channel AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_channel p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.channel_code = s.channel_code AND p.channel_name IS NOT DISTINCT FROM s.channel_name)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.channel_code ORDER BY days.i) AS run
    FROM stg_channel s JOIN days ON days.d = s.d
),
dim_channel AS (
    SELECT row_number() OVER (ORDER BY first_i, channel_code) AS dim_channel_id, channel_code, channel_name,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT channel_code, run, min(i) AS first_i, max(i) AS last_i, min(channel_name) AS channel_name
          FROM run_channel GROUP BY channel_code, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_channel AS (
    SELECT days.d, v.channel_code AS k, v.dim_channel_id AS sk
    FROM dim_channel v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
)
SELECT dim_channel_id, channel_code, channel_name, dtf_start_date, dtf_end_date, dtf_current_flag FROM dim_channel
