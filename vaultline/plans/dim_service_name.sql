-- Reference result of the job of the same name, over the raw extracts.
WITH days AS (
    SELECT d, row_number() OVER (ORDER BY d) AS i
    FROM (SELECT DISTINCT extract_date AS d FROM branches
          UNION SELECT DISTINCT extract_date FROM customers)
),
stg_service_name AS (
    SELECT days.d, p || v AS service_name_code, v || '_' || u AS description, u AS use_for
    FROM (SELECT service_name AS v, 'FT_' AS p, 'F' AS u FROM funds_transfers WHERE service_name IS NOT NULL
          UNION
          SELECT card_service_name, 'C_', 'C' FROM card_transactions WHERE card_service_name IS NOT NULL) codes
    CROSS JOIN days
),
run_service_name AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_service_name p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.service_name_code = s.service_name_code AND p.description IS NOT DISTINCT FROM s.description AND p.use_for IS NOT DISTINCT FROM s.use_for)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.service_name_code ORDER BY days.i) AS run
    FROM stg_service_name s JOIN days ON days.d = s.d
),
dim_service_name AS (
    SELECT row_number() OVER (ORDER BY first_i, service_name_code) AS dim_service_name_id, service_name_code, description, use_for,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT service_name_code, run, min(i) AS first_i, max(i) AS last_i, min(description) AS description, min(use_for) AS use_for
          FROM run_service_name GROUP BY service_name_code, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_service_name AS (
    SELECT days.d, v.service_name_code AS k, v.dim_service_name_id AS sk
    FROM dim_service_name v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
)
SELECT dim_service_name_id, service_name_code, description, use_for, dtf_start_date, dtf_end_date, dtf_current_flag FROM dim_service_name
