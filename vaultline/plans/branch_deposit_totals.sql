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
stg_account_deposit AS (
    SELECT a.d, a.deposit_id, c.k AS customer_id, a.deposit_type, a.deposit_term, a.maturity_date,
           b.sk AS dim_branch_id, b.k AS branch_id, a.created AS created_at, a.updated AS updated_at
    FROM (SELECT DISTINCT extract_date AS d, * EXCLUDE (extract_date) FROM deposit_accounts) a
    LEFT JOIN cur_customer c ON c.d = a.d AND c.k = a.customer_id
    LEFT JOIN cur_branch b ON b.d = a.d AND b.k = a.opening_branch
),
run_account_deposit AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_account_deposit p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.deposit_id = s.deposit_id AND p.customer_id IS NOT DISTINCT FROM s.customer_id AND p.deposit_type IS NOT DISTINCT FROM s.deposit_type AND p.deposit_term IS NOT DISTINCT FROM s.deposit_term AND p.maturity_date IS NOT DISTINCT FROM s.maturity_date AND p.dim_branch_id IS NOT DISTINCT FROM s.dim_branch_id AND p.branch_id IS NOT DISTINCT FROM s.branch_id AND p.created_at IS NOT DISTINCT FROM s.created_at AND p.updated_at IS NOT DISTINCT FROM s.updated_at)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.deposit_id ORDER BY days.i) AS run
    FROM stg_account_deposit s JOIN days ON days.d = s.d
),
dim_account_deposit AS (
    SELECT row_number() OVER (ORDER BY first_i, deposit_id) AS dim_account_deposit_id, deposit_id, customer_id, deposit_type, deposit_term, maturity_date, dim_branch_id, branch_id, created_at, updated_at,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT deposit_id, run, min(i) AS first_i, max(i) AS last_i, min(customer_id) AS customer_id, min(deposit_type) AS deposit_type, min(deposit_term) AS deposit_term, min(maturity_date) AS maturity_date, min(dim_branch_id) AS dim_branch_id, min(branch_id) AS branch_id, min(created_at) AS created_at, min(updated_at) AS updated_at
          FROM run_account_deposit GROUP BY deposit_id, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_account_deposit AS (
    SELECT days.d, v.deposit_id AS k, v.dim_account_deposit_id AS sk
    FROM dim_account_deposit v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
), dep AS (
SELECT DATE '2026-03-03' AS dtf_day_id, a.sk AS dim_deposit_id,
       CAST(coalesce(s.balance - o.outflow, s.balance) AS DECIMAL(20,2)) AS balance,
       s.interest_rate, s.customer_id AS dim_customer_id, s.updated AS dim_updated
FROM (SELECT DISTINCT * FROM deposit_accounts WHERE extract_date = DATE '2026-03-03') s
JOIN cur_account_deposit a ON a.d = DATE '2026-03-03' AND a.k = s.deposit_id

LEFT JOIN (SELECT from_account, sum(amount) AS outflow FROM funds_transfers
           WHERE from_account IS NOT NULL GROUP BY from_account) o ON o.from_account = s.deposit_id
WHERE s.customer_id IN (SELECT customer_id FROM dim_customer WHERE dtf_start_date <= DATE '2026-03-03'))
SELECT v.branch_id, count(*) AS accounts, CAST(sum(dep.balance) AS DECIMAL(30,2)) AS net_balance
FROM dep LEFT JOIN dim_account_deposit v ON v.dim_account_deposit_id = dep.dim_deposit_id
GROUP BY v.branch_id
