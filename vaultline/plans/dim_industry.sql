-- Reference result of the job of the same name, over the raw extracts.
WITH days AS (
    SELECT d, row_number() OVER (ORDER BY d) AS i
    FROM (SELECT DISTINCT extract_date AS d FROM branches
          UNION SELECT DISTINCT extract_date FROM customers)
),
stg_industry AS (
    SELECT DISTINCT extract_date AS d, industry_id, industry_name, description, created_at
    FROM industries
),
run_industry AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_industry p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.industry_id = s.industry_id AND p.industry_name IS NOT DISTINCT FROM s.industry_name AND p.description IS NOT DISTINCT FROM s.description AND p.created_at IS NOT DISTINCT FROM s.created_at)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.industry_id ORDER BY days.i) AS run
    FROM stg_industry s JOIN days ON days.d = s.d
),
dim_industry AS (
    SELECT row_number() OVER (ORDER BY first_i, industry_id) AS dim_industry_id, industry_id, industry_name, description, created_at,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT industry_id, run, min(i) AS first_i, max(i) AS last_i, min(industry_name) AS industry_name, min(description) AS description, min(created_at) AS created_at
          FROM run_industry GROUP BY industry_id, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_industry AS (
    SELECT days.d, v.industry_id AS k, v.dim_industry_id AS sk
    FROM dim_industry v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
)
SELECT dim_industry_id, industry_id, industry_name, description, created_at, dtf_start_date, dtf_end_date, dtf_current_flag FROM dim_industry
