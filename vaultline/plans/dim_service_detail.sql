-- Reference result of the job of the same name, over the raw extracts.
WITH days AS (
    SELECT d, row_number() OVER (ORDER BY d) AS i
    FROM (SELECT DISTINCT extract_date AS d FROM branches
          UNION SELECT DISTINCT extract_date FROM customers)
),
stg_service_detail AS (
    SELECT days.d, sd.* FROM (SELECT 'SD' || CASE WHEN n < 10 THEN lpad(CAST(n AS VARCHAR), 2, '0') ELSE CAST(n AS VARCHAR) END
             AS service_detail_code,
           service_name_code, service_detail
    FROM (SELECT service_name_code, service_detail,
                 row_number() OVER (ORDER BY service_name_code, service_detail NULLS FIRST) AS n
          FROM (SELECT 'FT_' || service_name AS service_name_code, service_detail
                FROM funds_transfers WHERE service_name IS NOT NULL
                UNION
                SELECT 'C_' || card_service_name, card_service_detail
                FROM card_transactions WHERE card_service_name IS NOT NULL))) sd CROSS JOIN days
),
run_service_detail AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_service_detail p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.service_detail_code = s.service_detail_code AND p.service_name_code IS NOT DISTINCT FROM s.service_name_code AND p.service_detail IS NOT DISTINCT FROM s.service_detail)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.service_detail_code ORDER BY days.i) AS run
    FROM stg_service_detail s JOIN days ON days.d = s.d
),
dim_service_detail AS (
    SELECT row_number() OVER (ORDER BY first_i, service_detail_code) AS dim_service_detail_id, service_detail_code, service_name_code, service_detail,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT service_detail_code, run, min(i) AS first_i, max(i) AS last_i, min(service_name_code) AS service_name_code, min(service_detail) AS service_detail
          FROM run_service_detail GROUP BY service_detail_code, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_service_detail AS (
    SELECT days.d, v.service_detail_code AS k, v.dim_service_detail_id AS sk
    FROM dim_service_detail v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
)
SELECT dim_service_detail_id, service_detail_code, service_name_code, service_detail, dtf_start_date, dtf_end_date, dtf_current_flag FROM dim_service_detail
