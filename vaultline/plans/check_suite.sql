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
s_branch AS (SELECT branch_id FROM stg_branch WHERE d = DATE '2026-03-04'),
s_industry AS (SELECT industry_id FROM stg_industry WHERE d = DATE '2026-03-04'),
s_segment AS (SELECT segment_code, segment_name FROM stg_customer_segment WHERE d = DATE '2026-03-04')
SELECT 'stg_branch' AS table_name, 'branch_id' AS column_name, 'unique' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures FROM (SELECT count(*) AS n FROM s_branch WHERE branch_id IS NOT NULL GROUP BY branch_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_branch', 'branch_id', 'not_null', count(*) FILTER (WHERE branch_id IS NULL) FROM s_branch
UNION ALL
SELECT 'stg_industry' AS table_name, 'industry_id' AS column_name, 'unique' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures FROM (SELECT count(*) AS n FROM s_industry WHERE industry_id IS NOT NULL GROUP BY industry_id HAVING count(*) > 1)
UNION ALL
SELECT 'stg_industry', 'industry_id', 'not_null', count(*) FILTER (WHERE industry_id IS NULL) FROM s_industry
UNION ALL
SELECT 'stg_customer_segment' AS table_name, 'segment_code' AS column_name, 'unique' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures FROM (SELECT count(*) AS n FROM s_segment WHERE segment_code IS NOT NULL GROUP BY segment_code HAVING count(*) > 1)
UNION ALL
SELECT 'stg_customer_segment', 'segment_code', 'not_null', count(*) FILTER (WHERE segment_code IS NULL) FROM s_segment
UNION ALL
SELECT 'stg_customer_segment', 'segment_name', 'not_null', count(*) FILTER (WHERE segment_name IS NULL) FROM s_segment
UNION ALL
SELECT 'dim_branch' AS table_name, 'dim_branch_id' AS column_name, 'unique' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures FROM (SELECT count(*) AS n FROM dim_branch WHERE dim_branch_id IS NOT NULL GROUP BY dim_branch_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_branch', 'dim_branch_id', 'not_null', count(*) FILTER (WHERE dim_branch_id IS NULL) FROM dim_branch
UNION ALL
SELECT 'dim_branch', 'branch_id', 'not_null', count(*) FILTER (WHERE branch_id IS NULL) FROM dim_branch
UNION ALL
SELECT 'dim_branch', 'branch_name', 'not_null', count(*) FILTER (WHERE branch_name IS NULL) FROM dim_branch
UNION ALL
SELECT 'dim_branch', 'dtf_start_date', 'not_null', count(*) FILTER (WHERE dtf_start_date IS NULL) FROM dim_branch
UNION ALL
SELECT 'dim_branch', 'level_code', 'accepted_values', count(*) FILTER (WHERE level_code IS NOT NULL AND level_code NOT IN (1, 2)) FROM dim_branch
UNION ALL
SELECT 'dim_branch', 'dtf_current_flag', 'accepted_values', count(*) FILTER (WHERE dtf_current_flag IS NOT NULL AND dtf_current_flag NOT IN ('Y', 'N')) FROM dim_branch
UNION ALL
SELECT 'dim_industry' AS table_name, 'dim_industry_id' AS column_name, 'unique' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures FROM (SELECT count(*) AS n FROM dim_industry WHERE dim_industry_id IS NOT NULL GROUP BY dim_industry_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_industry', 'dim_industry_id', 'not_null', count(*) FILTER (WHERE dim_industry_id IS NULL) FROM dim_industry
UNION ALL
SELECT 'dim_industry', 'industry_id', 'not_null', count(*) FILTER (WHERE industry_id IS NULL) FROM dim_industry
UNION ALL
SELECT 'dim_industry', 'industry_name', 'not_null', count(*) FILTER (WHERE industry_name IS NULL) FROM dim_industry
UNION ALL
SELECT 'dim_industry', 'dtf_start_date', 'not_null', count(*) FILTER (WHERE dtf_start_date IS NULL) FROM dim_industry
UNION ALL
SELECT 'dim_industry', 'dtf_current_flag', 'accepted_values', count(*) FILTER (WHERE dtf_current_flag IS NOT NULL AND dtf_current_flag NOT IN ('Y', 'N')) FROM dim_industry
UNION ALL
SELECT 'dim_customer_segment' AS table_name, 'dim_cusseg_id' AS column_name, 'unique' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures FROM (SELECT count(*) AS n FROM dim_customer_segment WHERE dim_cusseg_id IS NOT NULL GROUP BY dim_cusseg_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_customer_segment', 'dim_cusseg_id', 'not_null', count(*) FILTER (WHERE dim_cusseg_id IS NULL) FROM dim_customer_segment
UNION ALL
SELECT 'dim_customer_segment', 'segment_code', 'not_null', count(*) FILTER (WHERE segment_code IS NULL) FROM dim_customer_segment
UNION ALL
SELECT 'dim_customer_segment', 'segment_name', 'not_null', count(*) FILTER (WHERE segment_name IS NULL) FROM dim_customer_segment
UNION ALL
SELECT 'dim_customer_segment', 'dtf_start_date', 'not_null', count(*) FILTER (WHERE dtf_start_date IS NULL) FROM dim_customer_segment
UNION ALL
SELECT 'dim_customer_segment', 'dtf_current_flag', 'accepted_values', count(*) FILTER (WHERE dtf_current_flag IS NOT NULL AND dtf_current_flag NOT IN ('Y', 'N')) FROM dim_customer_segment
