-- Reference result of the job of the same name, over the raw extracts.
WITH days AS (
    SELECT d, row_number() OVER (ORDER BY d) AS i
    FROM (SELECT DISTINCT extract_date AS d FROM branches
          UNION SELECT DISTINCT extract_date FROM customers)
),
stg_branch AS (
    SELECT DISTINCT extract_date AS d, branch_code AS branch_id, branch_name, description,
           parent_branch, level_code
    FROM branches
),
run_branch AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_branch p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.branch_id = s.branch_id AND p.branch_name IS NOT DISTINCT FROM s.branch_name AND p.description IS NOT DISTINCT FROM s.description AND p.parent_branch IS NOT DISTINCT FROM s.parent_branch AND p.level_code IS NOT DISTINCT FROM s.level_code)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.branch_id ORDER BY days.i) AS run
    FROM stg_branch s JOIN days ON days.d = s.d
),
dim_branch AS (
    SELECT row_number() OVER (ORDER BY first_i, branch_id) AS dim_branch_id, branch_id, branch_name, description, parent_branch, level_code,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT branch_id, run, min(i) AS first_i, max(i) AS last_i, min(branch_name) AS branch_name, min(description) AS description, min(parent_branch) AS parent_branch, min(level_code) AS level_code
          FROM run_branch GROUP BY branch_id, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_branch AS (
    SELECT days.d, v.branch_id AS k, v.dim_branch_id AS sk, v.branch_name
    FROM dim_branch v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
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
),
stg_customer_segment AS (
    SELECT DISTINCT extract_date AS d, segment_code, lower(segment_code) AS segment_name
    FROM customers WHERE segment_code IS NOT NULL
),
run_customer_segment AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_customer_segment p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.segment_code = s.segment_code AND p.segment_name IS NOT DISTINCT FROM s.segment_name)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.segment_code ORDER BY days.i) AS run
    FROM stg_customer_segment s JOIN days ON days.d = s.d
),
dim_customer_segment AS (
    SELECT row_number() OVER (ORDER BY first_i, segment_code) AS dim_cusseg_id, segment_code, segment_name,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT segment_code, run, min(i) AS first_i, max(i) AS last_i, min(segment_name) AS segment_name
          FROM run_customer_segment GROUP BY segment_code, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_customer_segment AS (
    SELECT days.d, v.segment_code AS k, v.dim_cusseg_id AS sk
    FROM dim_customer_segment v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
)
    SELECT *, md5(coalesce(CAST(name AS VARCHAR), '') || coalesce(CAST(date_of_birth AS VARCHAR), '') || coalesce(CAST(segment_code AS VARCHAR), '') || coalesce(CAST(dim_cusseg_id AS VARCHAR), '') || coalesce(CAST(address AS VARCHAR), '') || coalesce(CAST(industry_code AS VARCHAR), '') || coalesce(CAST(dim_industry_id AS VARCHAR), '') || coalesce(CAST(marital_status AS VARCHAR), '') || coalesce(CAST(income_level AS VARCHAR), '') || coalesce(CAST(branch_code AS VARCHAR), '') || coalesce(CAST(dim_branch_id AS VARCHAR), '')) AS record_hash FROM (SELECT c.customer_id, trim(c.name, ' ') AS name,
       CASE WHEN regexp_full_match(c.date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(c.date_of_birth AS DATE) END AS date_of_birth, c.phone, c.email, c.segment_code,
       concat_ws(',', c.address_street, c.address_district, c.address_city) AS address,
       trim(c.gender, ' ') AS gender, c.nationality, c.industry_code, c.branch_code, c.id_type,
       c.id_number, CASE WHEN regexp_full_match(c.id_issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(c.id_issue_date AS DATE) END AS id_issue_date, c.id_issuer AS id_issue,
       c.marital_status, c.income_level,
       CASE WHEN regexp_full_match(c.customer_open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(c.customer_open_date AS DATE) END AS customer_open_date,
       br.sk AS dim_branch_id, ind.sk AS dim_industry_id, sg.sk AS dim_cusseg_id
FROM (SELECT DISTINCT * FROM customers WHERE extract_date = DATE '2026-03-03' AND customer_id IS NOT NULL) c
LEFT JOIN cur_branch br ON br.d = DATE '2026-03-03' AND br.k = c.branch_code
LEFT JOIN cur_industry ind ON ind.d = DATE '2026-03-03' AND ind.k = c.industry_code
LEFT JOIN cur_customer_segment sg ON sg.d = DATE '2026-03-03' AND sg.k = c.segment_code)
