-- Reference result of the job of the same name, over the raw extracts.
WITH sd AS (
    SELECT 'SD' || CASE WHEN n < 10 THEN lpad(CAST(n AS VARCHAR), 2, '0') ELSE CAST(n AS VARCHAR) END
             AS service_detail_code,
           service_name_code, service_detail
    FROM (SELECT service_name_code, service_detail,
                 row_number() OVER (ORDER BY service_name_code, service_detail NULLS FIRST) AS n
          FROM (SELECT 'FT_' || service_name AS service_name_code, service_detail
                FROM funds_transfers WHERE service_name IS NOT NULL
                UNION
                SELECT 'C_' || card_service_name, card_service_detail
                FROM card_transactions WHERE card_service_name IS NOT NULL))
),
days AS (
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
stg_account_payment AS (
    SELECT a.d, a.account_payment_id, a.customer_id, upper(c.name) AS account_name, a.account_status,
           b.k AS branch_id, a.open_date, a.updated_at
    FROM (SELECT DISTINCT extract_date AS d, * EXCLUDE (extract_date) FROM payment_accounts) a
    JOIN cur_customer c ON c.d = a.d AND c.k = a.customer_id
    LEFT JOIN cur_branch b ON b.d = a.d AND b.k = a.opening_branch
),
run_account_payment AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_account_payment p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.account_payment_id = s.account_payment_id AND p.customer_id IS NOT DISTINCT FROM s.customer_id AND p.account_name IS NOT DISTINCT FROM s.account_name AND p.account_status IS NOT DISTINCT FROM s.account_status AND p.branch_id IS NOT DISTINCT FROM s.branch_id AND p.open_date IS NOT DISTINCT FROM s.open_date AND p.updated_at IS NOT DISTINCT FROM s.updated_at)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.account_payment_id ORDER BY days.i) AS run
    FROM stg_account_payment s JOIN days ON days.d = s.d
),
dim_account_payment AS (
    SELECT row_number() OVER (ORDER BY first_i, account_payment_id) AS dim_account_payment_id, account_payment_id, customer_id, account_name, account_status, branch_id, open_date, updated_at,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT account_payment_id, run, min(i) AS first_i, max(i) AS last_i, min(customer_id) AS customer_id, min(account_name) AS account_name, min(account_status) AS account_status, min(branch_id) AS branch_id, min(open_date) AS open_date, min(updated_at) AS updated_at
          FROM run_account_payment GROUP BY account_payment_id, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_account_payment AS (
    SELECT days.d, v.account_payment_id AS k, v.dim_account_payment_id AS sk
    FROM dim_account_payment v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
),
stg_card_type AS (
    SELECT d, 'CT0' || CAST(row_number() OVER (PARTITION BY d ORDER BY card_type NULLS FIRST) AS VARCHAR)
             AS card_type_id,
           card_type AS card_description
    FROM (SELECT DISTINCT extract_date AS d, card_type FROM cards)
),
run_card_type AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_card_type p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.card_type_id = s.card_type_id AND p.card_description IS NOT DISTINCT FROM s.card_description)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.card_type_id ORDER BY days.i) AS run
    FROM stg_card_type s JOIN days ON days.d = s.d
),
dim_card_type AS (
    SELECT row_number() OVER (ORDER BY first_i, card_type_id) AS dim_card_type_id, card_type_id, card_description,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT card_type_id, run, min(i) AS first_i, max(i) AS last_i, min(card_description) AS card_description
          FROM run_card_type GROUP BY card_type_id, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_card_type AS (
    SELECT days.d, v.card_type_id AS k, v.dim_card_type_id AS sk, v.card_description
    FROM dim_card_type v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
),
stg_card AS (
    SELECT a.d, a.card_id, a.account_payment_id, t.k AS card_type_id, a.expiry_date, sha256(a.cvv) AS cvv,
           a.card_status, b.k AS opening_branch, a.card_create_at
    FROM (SELECT DISTINCT extract_date AS d, * EXCLUDE (extract_date) FROM cards) a
    LEFT JOIN cur_card_type t ON t.d = a.d AND t.card_description = a.card_type
    LEFT JOIN cur_branch b ON b.d = a.d AND b.k = a.opening_branch
    WHERE EXISTS (SELECT 1 FROM cur_account_payment p WHERE p.d = a.d AND p.k = a.account_payment_id)
),
run_card AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_card p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.card_id = s.card_id AND p.account_payment_id IS NOT DISTINCT FROM s.account_payment_id AND p.card_type_id IS NOT DISTINCT FROM s.card_type_id AND p.expiry_date IS NOT DISTINCT FROM s.expiry_date AND p.cvv IS NOT DISTINCT FROM s.cvv AND p.card_status IS NOT DISTINCT FROM s.card_status AND p.opening_branch IS NOT DISTINCT FROM s.opening_branch AND p.card_create_at IS NOT DISTINCT FROM s.card_create_at)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.card_id ORDER BY days.i) AS run
    FROM stg_card s JOIN days ON days.d = s.d
),
dim_card AS (
    SELECT row_number() OVER (ORDER BY first_i, card_id) AS dim_card_id, card_id, account_payment_id, card_type_id, expiry_date, cvv, card_status, opening_branch, card_create_at,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT card_id, run, min(i) AS first_i, max(i) AS last_i, min(account_payment_id) AS account_payment_id, min(card_type_id) AS card_type_id, min(expiry_date) AS expiry_date, min(cvv) AS cvv, min(card_status) AS card_status, min(opening_branch) AS opening_branch, min(card_create_at) AS card_create_at
          FROM run_card GROUP BY card_id, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_card AS (
    SELECT days.d, v.card_id AS k, v.dim_card_id AS sk
    FROM dim_card v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
)
SELECT DATE '2026-03-03' AS dtf_day_id, t.card_transaction_id, t.card_id, t.card_service_type, t.card_channel,
       t.card_service_name, sd.service_detail_code AS service_detail_id, t.amount, t.description,
       t.transaction_date
FROM card_transactions t
JOIN sd ON sd.service_detail = t.card_service_detail AND sd.service_name_code = 'C_' || t.card_service_name
WHERE CAST(t.transaction_date AS DATE) = DATE '2026-03-03'
  AND t.card_service_type IS NOT NULL AND t.card_service_name IS NOT NULL
  AND t.card_channel IS NOT NULL AND t.card_service_detail IS NOT NULL
  AND t.card_id IN (SELECT k FROM cur_card WHERE d = DATE '2026-03-03')
