-- Reference result of the job of the same name, over the raw extracts.
WITH days AS (
    SELECT d, row_number() OVER (ORDER BY d) AS i
    FROM (SELECT DISTINCT extract_date AS d FROM branches
          UNION SELECT DISTINCT extract_date FROM customers)
),
stg_partner AS (
    SELECT DISTINCT extract_date AS d, partner_code, CAST(NULL AS VARCHAR) AS partner_name,
           CAST(NULL AS VARCHAR) AS contact_info, CAST(NULL AS VARCHAR) AS bank_details
    FROM securities WHERE partner_code IS NOT NULL
),
run_partner AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_partner p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.partner_code = s.partner_code AND p.partner_name IS NOT DISTINCT FROM s.partner_name AND p.contact_info IS NOT DISTINCT FROM s.contact_info AND p.bank_details IS NOT DISTINCT FROM s.bank_details)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.partner_code ORDER BY days.i) AS run
    FROM stg_partner s JOIN days ON days.d = s.d
),
dim_partner AS (
    SELECT row_number() OVER (ORDER BY first_i, partner_code) AS dim_partner_id, partner_code, partner_name, contact_info, bank_details,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT partner_code, run, min(i) AS first_i, max(i) AS last_i, min(partner_name) AS partner_name, min(contact_info) AS contact_info, min(bank_details) AS bank_details
          FROM run_partner GROUP BY partner_code, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_partner AS (
    SELECT days.d, v.partner_code AS k, v.dim_partner_id AS sk
    FROM dim_partner v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
)
SELECT dim_partner_id, partner_code, partner_name, contact_info, bank_details, dtf_start_date, dtf_end_date, dtf_current_flag FROM dim_partner
