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
),
stg_customer AS (
    SELECT c.d, c.customer_id, trim(c.name, ' ') AS name,
           CASE WHEN regexp_full_match(c.date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(c.date_of_birth AS DATE) END AS date_of_birth,
           c.segment_code, sg.sk AS dim_cusseg_id,
           concat_ws(',', c.address_street, c.address_district, c.address_city) AS address,
           c.industry_code, ind.sk AS dim_industry_id, c.marital_status, c.income_level,
           c.branch_code, br.sk AS dim_branch_id
    FROM (SELECT DISTINCT extract_date AS d, * EXCLUDE (extract_date) FROM customers
          WHERE customer_id IS NOT NULL) c
    LEFT JOIN cur_branch br ON br.d = c.d AND br.k = c.branch_code
    LEFT JOIN cur_industry ind ON ind.d = c.d AND ind.k = c.industry_code
    LEFT JOIN cur_customer_segment sg ON sg.d = c.d AND sg.k = c.segment_code
),
run_customer AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_customer p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.customer_id = s.customer_id AND p.name IS NOT DISTINCT FROM s.name AND p.date_of_birth IS NOT DISTINCT FROM s.date_of_birth AND p.segment_code IS NOT DISTINCT FROM s.segment_code AND p.dim_cusseg_id IS NOT DISTINCT FROM s.dim_cusseg_id AND p.address IS NOT DISTINCT FROM s.address AND p.industry_code IS NOT DISTINCT FROM s.industry_code AND p.dim_industry_id IS NOT DISTINCT FROM s.dim_industry_id AND p.marital_status IS NOT DISTINCT FROM s.marital_status AND p.income_level IS NOT DISTINCT FROM s.income_level AND p.branch_code IS NOT DISTINCT FROM s.branch_code AND p.dim_branch_id IS NOT DISTINCT FROM s.dim_branch_id)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.customer_id ORDER BY days.i) AS run
    FROM stg_customer s JOIN days ON days.d = s.d
),
dim_customer AS (
    SELECT row_number() OVER (ORDER BY first_i, customer_id) AS dim_customer_id, customer_id, name, date_of_birth, segment_code, dim_cusseg_id, address, industry_code, dim_industry_id, marital_status, income_level, branch_code, dim_branch_id,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT customer_id, run, min(i) AS first_i, max(i) AS last_i, min(name) AS name, min(date_of_birth) AS date_of_birth, min(segment_code) AS segment_code, min(dim_cusseg_id) AS dim_cusseg_id, min(address) AS address, min(industry_code) AS industry_code, min(dim_industry_id) AS dim_industry_id, min(marital_status) AS marital_status, min(income_level) AS income_level, min(branch_code) AS branch_code, min(dim_branch_id) AS dim_branch_id
          FROM run_customer GROUP BY customer_id, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_customer AS (
    SELECT days.d, v.customer_id AS k, v.dim_customer_id AS sk, v.name
    FROM dim_customer v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
),
stg_collateral AS (
    SELECT a.d, a.collateral_id, a.owner_id, a.collateral_type, a.collateral_value, a.description,
           c.sk AS dim_customer_id
    FROM (SELECT DISTINCT extract_date AS d, * EXCLUDE (extract_date) FROM collaterals) a
    LEFT JOIN cur_customer c ON c.d = a.d AND c.k = a.owner_id
),
run_collateral AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_collateral p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.collateral_id = s.collateral_id AND p.owner_id IS NOT DISTINCT FROM s.owner_id AND p.collateral_type IS NOT DISTINCT FROM s.collateral_type AND p.collateral_value IS NOT DISTINCT FROM s.collateral_value AND p.description IS NOT DISTINCT FROM s.description AND p.dim_customer_id IS NOT DISTINCT FROM s.dim_customer_id)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.collateral_id ORDER BY days.i) AS run
    FROM stg_collateral s JOIN days ON days.d = s.d
),
dim_collateral AS (
    SELECT row_number() OVER (ORDER BY first_i, collateral_id) AS dim_coll_id, collateral_id, owner_id, collateral_type, collateral_value, description, dim_customer_id,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT collateral_id, run, min(i) AS first_i, max(i) AS last_i, min(owner_id) AS owner_id, min(collateral_type) AS collateral_type, min(collateral_value) AS collateral_value, min(description) AS description, min(dim_customer_id) AS dim_customer_id
          FROM run_collateral GROUP BY collateral_id, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_collateral AS (
    SELECT days.d, v.collateral_id AS k, v.dim_coll_id AS sk, v.description, v.collateral_type
    FROM dim_collateral v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
),
stg_collateral_right AS (
    SELECT a.d, a.right_id, a.collateral_id, c.sk AS dim_coll_id, c.description, c.collateral_type,
           CAST(NULL AS VARCHAR) AS right_type, CAST(NULL AS VARCHAR) AS right_holder,
           CAST(NULL AS DATE) AS start_date, CAST(NULL AS DATE) AS end_date
    FROM (SELECT DISTINCT extract_date AS d, right_id, collateral_id FROM loans
          WHERE right_id IS NOT NULL AND collateral_id IS NOT NULL) a
    LEFT JOIN cur_collateral c ON c.d = a.d AND c.k = a.collateral_id
),
run_collateral_right AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_collateral_right p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.right_id = s.right_id AND p.collateral_id IS NOT DISTINCT FROM s.collateral_id AND p.dim_coll_id IS NOT DISTINCT FROM s.dim_coll_id AND p.description IS NOT DISTINCT FROM s.description AND p.collateral_type IS NOT DISTINCT FROM s.collateral_type AND p.right_type IS NOT DISTINCT FROM s.right_type AND p.right_holder IS NOT DISTINCT FROM s.right_holder AND p.start_date IS NOT DISTINCT FROM s.start_date AND p.end_date IS NOT DISTINCT FROM s.end_date)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.right_id ORDER BY days.i) AS run
    FROM stg_collateral_right s JOIN days ON days.d = s.d
),
dim_collateral_right AS (
    SELECT row_number() OVER (ORDER BY first_i, right_id) AS dim_collateral_right_id, right_id, collateral_id, dim_coll_id, description, collateral_type, right_type, right_holder, start_date, end_date,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT right_id, run, min(i) AS first_i, max(i) AS last_i, min(collateral_id) AS collateral_id, min(dim_coll_id) AS dim_coll_id, min(description) AS description, min(collateral_type) AS collateral_type, min(right_type) AS right_type, min(right_holder) AS right_holder, min(start_date) AS start_date, min(end_date) AS end_date
          FROM run_collateral_right GROUP BY right_id, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_collateral_right AS (
    SELECT days.d, v.right_id AS k, v.dim_collateral_right_id AS sk
    FROM dim_collateral_right v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
)
SELECT DATE '2026-03-03' AS dtf_day_id, l.loan_id, c.sk AS dim_customer_id, l.collateral_id,
       k.collateral_type AS coll_type, k.description AS coll_description, r.sk AS dim_right_id,
       l.loan_type, l.interest_rate, l.loan_term, l.disbursement_date, l.maturity_date,
       l.disbursement_amount, l.outstanding_balance, l.industry_code, i.sk AS dim_industry_id,
       l.loan_status, l.payment_schedule, l.penalty_rate, l.penalty_spread, b.sk AS dim_branch_id,
       b.branch_name, l.created_at, l.update_at
FROM (SELECT DISTINCT * EXCLUDE (extract_date) FROM loans WHERE extract_date = DATE '2026-03-03') l
LEFT JOIN cur_customer c ON c.d = DATE '2026-03-03' AND c.k = l.customer_id
LEFT JOIN cur_collateral k ON k.d = DATE '2026-03-03' AND k.k = l.collateral_id
LEFT JOIN cur_collateral_right r ON r.d = DATE '2026-03-03' AND r.k = l.right_id
LEFT JOIN cur_industry i ON i.d = DATE '2026-03-03' AND i.k = l.industry_code
LEFT JOIN cur_branch b ON b.d = DATE '2026-03-03' AND b.k = l.opening_branch
