-- Reference result of the job of the same name, over the raw extracts.
WITH days AS (
    SELECT d, row_number() OVER (ORDER BY d) AS i
    FROM (SELECT DISTINCT extract_date AS d FROM branches
          UNION SELECT DISTINCT extract_date FROM customers)
),
stg_type_name_channel AS (
    SELECT days.d, t.tnc_key, t.service_type_code, t.service_name_code, t.service_channel_code
    FROM (SELECT row_number() OVER (ORDER BY record_hash, service_type_code NULLS FIRST,
                                       service_name_code NULLS FIRST, service_channel_code NULLS FIRST)
             AS tnc_key,
           service_type_code, service_name_code, service_channel_code, record_hash
    FROM (SELECT *, md5(coalesce(service_type_code, '') || coalesce(service_name_code, '')
                        || coalesce(service_channel_code, '')) AS record_hash
          FROM (SELECT service_type AS service_type_code, service_name AS service_name_code,
                       channel AS service_channel_code FROM funds_transfers
                UNION
                SELECT card_service_type, card_service_name, card_channel FROM card_transactions))) t CROSS JOIN days
),
run_type_name_channel AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_type_name_channel p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.tnc_key = s.tnc_key AND p.service_type_code IS NOT DISTINCT FROM s.service_type_code AND p.service_name_code IS NOT DISTINCT FROM s.service_name_code AND p.service_channel_code IS NOT DISTINCT FROM s.service_channel_code)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.tnc_key ORDER BY days.i) AS run
    FROM stg_type_name_channel s JOIN days ON days.d = s.d
),
dim_type_name_channel AS (
    SELECT row_number() OVER (ORDER BY first_i, tnc_key) AS dim_type_name_channel_id, tnc_key, service_type_code, service_name_code, service_channel_code,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT tnc_key, run, min(i) AS first_i, max(i) AS last_i, min(service_type_code) AS service_type_code, min(service_name_code) AS service_name_code, min(service_channel_code) AS service_channel_code
          FROM run_type_name_channel GROUP BY tnc_key, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_type_name_channel AS (
    SELECT days.d, v.tnc_key AS k, v.dim_type_name_channel_id AS sk
    FROM dim_type_name_channel v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
)
SELECT dim_type_name_channel_id, tnc_key, service_type_code, service_name_code, service_channel_code, dtf_start_date, dtf_end_date, dtf_current_flag FROM dim_type_name_channel
