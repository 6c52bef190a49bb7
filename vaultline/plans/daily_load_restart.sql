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
stg_currency AS (
    SELECT DISTINCT days.d, ccy AS currency_code, CAST(NULL AS VARCHAR) AS currency_name,
           CAST(NULL AS DECIMAL(18,6)) AS exchange_rate, CAST(NULL AS DATE) AS last_updated
    FROM funds_transfers JOIN days ON CAST(booking_date AS DATE) = days.d
    WHERE ccy IS NOT NULL
),
run_currency AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_currency p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.currency_code = s.currency_code AND p.currency_name IS NOT DISTINCT FROM s.currency_name AND p.exchange_rate IS NOT DISTINCT FROM s.exchange_rate AND p.last_updated IS NOT DISTINCT FROM s.last_updated)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.currency_code ORDER BY days.i) AS run
    FROM stg_currency s JOIN days ON days.d = s.d
),
dim_currency AS (
    SELECT row_number() OVER (ORDER BY first_i, currency_code) AS dim_currency_id, currency_code, currency_name, exchange_rate, last_updated,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT currency_code, run, min(i) AS first_i, max(i) AS last_i, min(currency_name) AS currency_name, min(exchange_rate) AS exchange_rate, min(last_updated) AS last_updated
          FROM run_currency GROUP BY currency_code, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_currency AS (
    SELECT days.d, v.currency_code AS k, v.dim_currency_id AS sk
    FROM dim_currency v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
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
stg_channel AS (
    SELECT days.d, p || v AS channel_code,
           CASE v WHEN 'MB' THEN 'Mobile Banking' WHEN 'IB' THEN 'Internet Banking'
                  WHEN 'ATM' THEN 'Giao dịch qua ATM' WHEN 'TL' THEN 'Giao dịch tại quầy'
                  WHEN 'POS' THEN 'Giao dịch thẻ tại quầy thanh toán' WHEN 'VTK' THEN 'Vay/ Tiết kiệm'
                  WHEN 'OTHER' THEN 'Kênh khác' ELSE 'Không xác định' END AS channel_name
    FROM (SELECT channel AS v, 'FT_' AS p, 'F' AS u FROM funds_transfers WHERE channel IS NOT NULL
    UNION
    SELECT card_channel, 'C_', 'C' FROM card_transactions WHERE card_channel IS NOT NULL) codes CROSS JOIN days
),
run_channel AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_channel p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.channel_code = s.channel_code AND p.channel_name IS NOT DISTINCT FROM s.channel_name)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.channel_code ORDER BY days.i) AS run
    FROM stg_channel s JOIN days ON days.d = s.d
),
dim_channel AS (
    SELECT row_number() OVER (ORDER BY first_i, channel_code) AS dim_channel_id, channel_code, channel_name,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT channel_code, run, min(i) AS first_i, max(i) AS last_i, min(channel_name) AS channel_name
          FROM run_channel GROUP BY channel_code, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_channel AS (
    SELECT days.d, v.channel_code AS k, v.dim_channel_id AS sk
    FROM dim_channel v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
),
stg_service_type AS (
    SELECT days.d, p || v AS service_type_code, v || '_' || u AS description, u AS use_for
    FROM (SELECT service_type AS v, 'FT_' AS p, 'F' AS u FROM funds_transfers WHERE service_type IS NOT NULL
          UNION
          SELECT card_service_type, 'C_', 'C' FROM card_transactions WHERE card_service_type IS NOT NULL) codes
    CROSS JOIN days
),
run_service_type AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_service_type p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.service_type_code = s.service_type_code AND p.description IS NOT DISTINCT FROM s.description AND p.use_for IS NOT DISTINCT FROM s.use_for)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.service_type_code ORDER BY days.i) AS run
    FROM stg_service_type s JOIN days ON days.d = s.d
),
dim_service_type AS (
    SELECT row_number() OVER (ORDER BY first_i, service_type_code) AS dim_service_type_id, service_type_code, description, use_for,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT service_type_code, run, min(i) AS first_i, max(i) AS last_i, min(description) AS description, min(use_for) AS use_for
          FROM run_service_type GROUP BY service_type_code, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_service_type AS (
    SELECT days.d, v.service_type_code AS k, v.dim_service_type_id AS sk
    FROM dim_service_type v JOIN days
      ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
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
stg_security AS (
    SELECT s.d, s.security_id, s.security_type, s.partner_code, p.sk AS dim_partner_id
    FROM (SELECT DISTINCT extract_date AS d, security_id, security_type, partner_code FROM securities) s
    LEFT JOIN cur_partner p ON p.d = s.d AND p.k = s.partner_code
),
run_security AS (
    SELECT s.*, days.i,
           sum(CASE WHEN EXISTS (SELECT 1 FROM stg_security p JOIN days pd ON pd.d = p.d
                                 WHERE pd.i = days.i - 1 AND p.security_id = s.security_id AND p.security_type IS NOT DISTINCT FROM s.security_type AND p.partner_code IS NOT DISTINCT FROM s.partner_code AND p.dim_partner_id IS NOT DISTINCT FROM s.dim_partner_id)
                    THEN 0 ELSE 1 END)
             OVER (PARTITION BY s.security_id ORDER BY days.i) AS run
    FROM stg_security s JOIN days ON days.d = s.d
),
dim_security AS (
    SELECT row_number() OVER (ORDER BY first_i, security_id) AS dim_security_id, security_id, security_type, partner_code, dim_partner_id,
           fd.d AS dtf_start_date, ed.d AS dtf_end_date,
           CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
    FROM (SELECT security_id, run, min(i) AS first_i, max(i) AS last_i, min(security_type) AS security_type, min(partner_code) AS partner_code, min(dim_partner_id) AS dim_partner_id
          FROM run_security GROUP BY security_id, run) v
    JOIN days fd ON fd.i = v.first_i
    LEFT JOIN days ed ON ed.i = v.last_i + 1
),
cur_security AS (
    SELECT days.d, v.security_id AS k, v.dim_security_id AS sk
    FROM dim_security v JOIN days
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
SELECT 'dim_branch' AS table_name, count(*) AS row_count FROM dim_branch
UNION ALL
SELECT 'dim_industry' AS table_name, count(*) AS row_count FROM dim_industry
UNION ALL
SELECT 'dim_customer_segment' AS table_name, count(*) AS row_count FROM dim_customer_segment
UNION ALL
SELECT 'dim_currency' AS table_name, count(*) AS row_count FROM dim_currency
UNION ALL
SELECT 'dim_partner' AS table_name, count(*) AS row_count FROM dim_partner
UNION ALL
SELECT 'dim_card_type' AS table_name, count(*) AS row_count FROM dim_card_type
UNION ALL
SELECT 'dim_channel' AS table_name, count(*) AS row_count FROM dim_channel
UNION ALL
SELECT 'dim_service_type' AS table_name, count(*) AS row_count FROM dim_service_type
UNION ALL
SELECT 'dim_service_name' AS table_name, count(*) AS row_count FROM dim_service_name
UNION ALL
SELECT 'dim_service_detail' AS table_name, count(*) AS row_count FROM dim_service_detail
UNION ALL
SELECT 'dim_type_name_channel' AS table_name, count(*) AS row_count FROM dim_type_name_channel
UNION ALL
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer
UNION ALL
SELECT 'dim_security' AS table_name, count(*) AS row_count FROM dim_security
UNION ALL
SELECT 'dim_account_deposit' AS table_name, count(*) AS row_count FROM dim_account_deposit
UNION ALL
SELECT 'dim_account_payment' AS table_name, count(*) AS row_count FROM dim_account_payment
UNION ALL
SELECT 'dim_collateral' AS table_name, count(*) AS row_count FROM dim_collateral
UNION ALL
SELECT 'dim_card' AS table_name, count(*) AS row_count FROM dim_card
UNION ALL
SELECT 'dim_collateral_right' AS table_name, count(*) AS row_count FROM dim_collateral_right
UNION ALL
SELECT 'fact_funds_transfer' AS table_name, CAST(sum(n) AS BIGINT) AS row_count FROM (
    SELECT count(*) AS n FROM (
        SELECT DATE '2026-03-02' AS dtf_day_id, transaction_id, ref_id, service_type, channel, service_name, service_detail, amount, ccy, fee_amount, description, booking_date, status, from_account, to_account
        FROM funds_transfers
        WHERE CAST(booking_date AS DATE) = DATE '2026-03-02'
          AND service_type IS NOT NULL AND service_name IS NOT NULL AND channel IS NOT NULL
          AND service_detail IS NOT NULL

    )
    UNION ALL
SELECT count(*) AS n FROM (
        SELECT DATE '2026-03-03' AS dtf_day_id, transaction_id, ref_id, service_type, channel, service_name, service_detail, amount, ccy, fee_amount, description, booking_date, status, from_account, to_account
        FROM funds_transfers
        WHERE CAST(booking_date AS DATE) = DATE '2026-03-03'
          AND service_type IS NOT NULL AND service_name IS NOT NULL AND channel IS NOT NULL
          AND service_detail IS NOT NULL

    )
    UNION ALL
SELECT count(*) AS n FROM (
        SELECT DATE '2026-03-04' AS dtf_day_id, transaction_id, ref_id, service_type, channel, service_name, service_detail, amount, ccy, fee_amount, description, booking_date, status, from_account, to_account
        FROM funds_transfers
        WHERE CAST(booking_date AS DATE) = DATE '2026-03-04'
          AND service_type IS NOT NULL AND service_name IS NOT NULL AND channel IS NOT NULL
          AND service_detail IS NOT NULL

    )
)
UNION ALL
SELECT 'fact_card_transaction' AS table_name, CAST(sum(n) AS BIGINT) AS row_count FROM (
    SELECT count(*) AS n FROM (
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
        SELECT DATE '2026-03-02' AS dtf_day_id, t.card_transaction_id, t.card_id, t.card_service_type, t.card_channel,
               t.card_service_name, sd.service_detail_code AS service_detail_id, t.amount, t.description,
               t.transaction_date
        FROM card_transactions t
        JOIN sd ON sd.service_detail = t.card_service_detail AND sd.service_name_code = 'C_' || t.card_service_name
        WHERE CAST(t.transaction_date AS DATE) = DATE '2026-03-02'
          AND t.card_service_type IS NOT NULL AND t.card_service_name IS NOT NULL
          AND t.card_channel IS NOT NULL AND t.card_service_detail IS NOT NULL
          AND t.card_id IN (SELECT k FROM cur_card WHERE d = DATE '2026-03-02')

    )
    UNION ALL
SELECT count(*) AS n FROM (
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

    )
    UNION ALL
SELECT count(*) AS n FROM (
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
        SELECT DATE '2026-03-04' AS dtf_day_id, t.card_transaction_id, t.card_id, t.card_service_type, t.card_channel,
               t.card_service_name, sd.service_detail_code AS service_detail_id, t.amount, t.description,
               t.transaction_date
        FROM card_transactions t
        JOIN sd ON sd.service_detail = t.card_service_detail AND sd.service_name_code = 'C_' || t.card_service_name
        WHERE CAST(t.transaction_date AS DATE) = DATE '2026-03-04'
          AND t.card_service_type IS NOT NULL AND t.card_service_name IS NOT NULL
          AND t.card_channel IS NOT NULL AND t.card_service_detail IS NOT NULL
          AND t.card_id IN (SELECT k FROM cur_card WHERE d = DATE '2026-03-04')

    )
)
UNION ALL
SELECT 'fact_deposit_balance' AS table_name, CAST(sum(n) AS BIGINT) AS row_count FROM (
    SELECT count(*) AS n FROM (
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
        )
        SELECT DATE '2026-03-02' AS dtf_day_id, a.sk AS dim_deposit_id,
               CAST(coalesce(s.balance - o.outflow, s.balance) AS DECIMAL(20,2)) AS balance,
               s.interest_rate, s.customer_id AS dim_customer_id, s.updated AS dim_updated
        FROM (SELECT DISTINCT * FROM deposit_accounts WHERE extract_date = DATE '2026-03-02') s
        JOIN cur_account_deposit a ON a.d = DATE '2026-03-02' AND a.k = s.deposit_id

        LEFT JOIN (SELECT from_account, sum(amount) AS outflow FROM funds_transfers
                   WHERE from_account IS NOT NULL GROUP BY from_account) o ON o.from_account = s.deposit_id
        WHERE s.customer_id IN (SELECT customer_id FROM dim_customer WHERE dtf_start_date <= DATE '2026-03-02')

    )
    UNION ALL
SELECT count(*) AS n FROM (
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
        )
        SELECT DATE '2026-03-03' AS dtf_day_id, a.sk AS dim_deposit_id,
               CAST(coalesce(s.balance - o.outflow, s.balance) AS DECIMAL(20,2)) AS balance,
               s.interest_rate, s.customer_id AS dim_customer_id, s.updated AS dim_updated
        FROM (SELECT DISTINCT * FROM deposit_accounts WHERE extract_date = DATE '2026-03-03') s
        JOIN cur_account_deposit a ON a.d = DATE '2026-03-03' AND a.k = s.deposit_id

        LEFT JOIN (SELECT from_account, sum(amount) AS outflow FROM funds_transfers
                   WHERE from_account IS NOT NULL GROUP BY from_account) o ON o.from_account = s.deposit_id
        WHERE s.customer_id IN (SELECT customer_id FROM dim_customer WHERE dtf_start_date <= DATE '2026-03-03')

    )
    UNION ALL
SELECT count(*) AS n FROM (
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
        )
        SELECT DATE '2026-03-04' AS dtf_day_id, a.sk AS dim_deposit_id,
               CAST(coalesce(s.balance - o.outflow, s.balance) AS DECIMAL(20,2)) AS balance,
               s.interest_rate, s.customer_id AS dim_customer_id, s.updated AS dim_updated
        FROM (SELECT DISTINCT * FROM deposit_accounts WHERE extract_date = DATE '2026-03-04') s
        JOIN cur_account_deposit a ON a.d = DATE '2026-03-04' AND a.k = s.deposit_id

        LEFT JOIN (SELECT from_account, sum(amount) AS outflow FROM funds_transfers
                   WHERE from_account IS NOT NULL GROUP BY from_account) o ON o.from_account = s.deposit_id
        WHERE s.customer_id IN (SELECT customer_id FROM dim_customer WHERE dtf_start_date <= DATE '2026-03-04')

    )
)
UNION ALL
SELECT 'fact_payment_balance' AS table_name, CAST(sum(n) AS BIGINT) AS row_count FROM (
    SELECT count(*) AS n FROM (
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
        )
        SELECT DATE '2026-03-02' AS dtf_day_id,
               CAST(coalesce(s.account_balance - o.outflow, s.account_balance) AS DECIMAL(20,2)) AS account_balance,
               s.account_payment_id AS dim_account_payment_id, s.customer_id AS dim_customer_id,
               s.updated_at AS dim_updated
        FROM (SELECT DISTINCT * FROM payment_accounts WHERE extract_date = DATE '2026-03-02') s
        LEFT JOIN (SELECT from_account, sum(amount) AS outflow FROM funds_transfers
                   WHERE from_account IS NOT NULL GROUP BY from_account) o
          ON o.from_account = s.account_payment_id
        WHERE s.account_payment_id IN (SELECT k FROM cur_account_payment WHERE d = DATE '2026-03-02')
          AND s.customer_id IN (SELECT customer_id FROM dim_customer WHERE dtf_start_date <= DATE '2026-03-02')

    )
    UNION ALL
SELECT count(*) AS n FROM (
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
        )
        SELECT DATE '2026-03-03' AS dtf_day_id,
               CAST(coalesce(s.account_balance - o.outflow, s.account_balance) AS DECIMAL(20,2)) AS account_balance,
               s.account_payment_id AS dim_account_payment_id, s.customer_id AS dim_customer_id,
               s.updated_at AS dim_updated
        FROM (SELECT DISTINCT * FROM payment_accounts WHERE extract_date = DATE '2026-03-03') s
        LEFT JOIN (SELECT from_account, sum(amount) AS outflow FROM funds_transfers
                   WHERE from_account IS NOT NULL GROUP BY from_account) o
          ON o.from_account = s.account_payment_id
        WHERE s.account_payment_id IN (SELECT k FROM cur_account_payment WHERE d = DATE '2026-03-03')
          AND s.customer_id IN (SELECT customer_id FROM dim_customer WHERE dtf_start_date <= DATE '2026-03-03')

    )
    UNION ALL
SELECT count(*) AS n FROM (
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
        )
        SELECT DATE '2026-03-04' AS dtf_day_id,
               CAST(coalesce(s.account_balance - o.outflow, s.account_balance) AS DECIMAL(20,2)) AS account_balance,
               s.account_payment_id AS dim_account_payment_id, s.customer_id AS dim_customer_id,
               s.updated_at AS dim_updated
        FROM (SELECT DISTINCT * FROM payment_accounts WHERE extract_date = DATE '2026-03-04') s
        LEFT JOIN (SELECT from_account, sum(amount) AS outflow FROM funds_transfers
                   WHERE from_account IS NOT NULL GROUP BY from_account) o
          ON o.from_account = s.account_payment_id
        WHERE s.account_payment_id IN (SELECT k FROM cur_account_payment WHERE d = DATE '2026-03-04')
          AND s.customer_id IN (SELECT customer_id FROM dim_customer WHERE dtf_start_date <= DATE '2026-03-04')

    )
)
UNION ALL
SELECT 'fact_loan_and_deposit' AS table_name, CAST(sum(n) AS BIGINT) AS row_count FROM (
    SELECT count(*) AS n FROM (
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
        SELECT DATE '2026-03-02' AS dtf_day_id, l.loan_id, c.sk AS dim_customer_id, l.collateral_id,
               k.collateral_type AS coll_type, k.description AS coll_description, r.sk AS dim_right_id,
               l.loan_type, l.interest_rate, l.loan_term, l.disbursement_date, l.maturity_date,
               l.disbursement_amount, l.outstanding_balance, l.industry_code, i.sk AS dim_industry_id,
               l.loan_status, l.payment_schedule, l.penalty_rate, l.penalty_spread, b.sk AS dim_branch_id,
               b.branch_name, l.created_at, l.update_at
        FROM (SELECT DISTINCT * EXCLUDE (extract_date) FROM loans WHERE extract_date = DATE '2026-03-02') l
        LEFT JOIN cur_customer c ON c.d = DATE '2026-03-02' AND c.k = l.customer_id
        LEFT JOIN cur_collateral k ON k.d = DATE '2026-03-02' AND k.k = l.collateral_id
        LEFT JOIN cur_collateral_right r ON r.d = DATE '2026-03-02' AND r.k = l.right_id
        LEFT JOIN cur_industry i ON i.d = DATE '2026-03-02' AND i.k = l.industry_code
        LEFT JOIN cur_branch b ON b.d = DATE '2026-03-02' AND b.k = l.opening_branch

    )
    UNION ALL
SELECT count(*) AS n FROM (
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

    )
    UNION ALL
SELECT count(*) AS n FROM (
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
        SELECT DATE '2026-03-04' AS dtf_day_id, l.loan_id, c.sk AS dim_customer_id, l.collateral_id,
               k.collateral_type AS coll_type, k.description AS coll_description, r.sk AS dim_right_id,
               l.loan_type, l.interest_rate, l.loan_term, l.disbursement_date, l.maturity_date,
               l.disbursement_amount, l.outstanding_balance, l.industry_code, i.sk AS dim_industry_id,
               l.loan_status, l.payment_schedule, l.penalty_rate, l.penalty_spread, b.sk AS dim_branch_id,
               b.branch_name, l.created_at, l.update_at
        FROM (SELECT DISTINCT * EXCLUDE (extract_date) FROM loans WHERE extract_date = DATE '2026-03-04') l
        LEFT JOIN cur_customer c ON c.d = DATE '2026-03-04' AND c.k = l.customer_id
        LEFT JOIN cur_collateral k ON k.d = DATE '2026-03-04' AND k.k = l.collateral_id
        LEFT JOIN cur_collateral_right r ON r.d = DATE '2026-03-04' AND r.k = l.right_id
        LEFT JOIN cur_industry i ON i.d = DATE '2026-03-04' AND i.k = l.industry_code
        LEFT JOIN cur_branch b ON b.d = DATE '2026-03-04' AND b.k = l.opening_branch

    )
)
UNION ALL
SELECT 'fact_security_value' AS table_name, CAST(sum(n) AS BIGINT) AS row_count FROM (
    SELECT count(*) AS n FROM (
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
        ),
        stg_security AS (
            SELECT s.d, s.security_id, s.security_type, s.partner_code, p.sk AS dim_partner_id
            FROM (SELECT DISTINCT extract_date AS d, security_id, security_type, partner_code FROM securities) s
            LEFT JOIN cur_partner p ON p.d = s.d AND p.k = s.partner_code
        ),
        run_security AS (
            SELECT s.*, days.i,
                   sum(CASE WHEN EXISTS (SELECT 1 FROM stg_security p JOIN days pd ON pd.d = p.d
                                         WHERE pd.i = days.i - 1 AND p.security_id = s.security_id AND p.security_type IS NOT DISTINCT FROM s.security_type AND p.partner_code IS NOT DISTINCT FROM s.partner_code AND p.dim_partner_id IS NOT DISTINCT FROM s.dim_partner_id)
                            THEN 0 ELSE 1 END)
                     OVER (PARTITION BY s.security_id ORDER BY days.i) AS run
            FROM stg_security s JOIN days ON days.d = s.d
        ),
        dim_security AS (
            SELECT row_number() OVER (ORDER BY first_i, security_id) AS dim_security_id, security_id, security_type, partner_code, dim_partner_id,
                   fd.d AS dtf_start_date, ed.d AS dtf_end_date,
                   CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
            FROM (SELECT security_id, run, min(i) AS first_i, max(i) AS last_i, min(security_type) AS security_type, min(partner_code) AS partner_code, min(dim_partner_id) AS dim_partner_id
                  FROM run_security GROUP BY security_id, run) v
            JOIN days fd ON fd.i = v.first_i
            LEFT JOIN days ed ON ed.i = v.last_i + 1
        ),
        cur_security AS (
            SELECT days.d, v.security_id AS k, v.dim_security_id AS sk
            FROM dim_security v JOIN days
              ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
        )
        SELECT DATE '2026-03-02' AS dtf_day_id, c.sk AS dim_security_id, s.purchase_price, s.market_value, s.purchase_date
        FROM (SELECT DISTINCT * FROM securities WHERE extract_date = DATE '2026-03-02' AND security_id IS NOT NULL) s
        JOIN cur_security c ON c.d = DATE '2026-03-02' AND c.k = s.security_id

    )
    UNION ALL
SELECT count(*) AS n FROM (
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
        ),
        stg_security AS (
            SELECT s.d, s.security_id, s.security_type, s.partner_code, p.sk AS dim_partner_id
            FROM (SELECT DISTINCT extract_date AS d, security_id, security_type, partner_code FROM securities) s
            LEFT JOIN cur_partner p ON p.d = s.d AND p.k = s.partner_code
        ),
        run_security AS (
            SELECT s.*, days.i,
                   sum(CASE WHEN EXISTS (SELECT 1 FROM stg_security p JOIN days pd ON pd.d = p.d
                                         WHERE pd.i = days.i - 1 AND p.security_id = s.security_id AND p.security_type IS NOT DISTINCT FROM s.security_type AND p.partner_code IS NOT DISTINCT FROM s.partner_code AND p.dim_partner_id IS NOT DISTINCT FROM s.dim_partner_id)
                            THEN 0 ELSE 1 END)
                     OVER (PARTITION BY s.security_id ORDER BY days.i) AS run
            FROM stg_security s JOIN days ON days.d = s.d
        ),
        dim_security AS (
            SELECT row_number() OVER (ORDER BY first_i, security_id) AS dim_security_id, security_id, security_type, partner_code, dim_partner_id,
                   fd.d AS dtf_start_date, ed.d AS dtf_end_date,
                   CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
            FROM (SELECT security_id, run, min(i) AS first_i, max(i) AS last_i, min(security_type) AS security_type, min(partner_code) AS partner_code, min(dim_partner_id) AS dim_partner_id
                  FROM run_security GROUP BY security_id, run) v
            JOIN days fd ON fd.i = v.first_i
            LEFT JOIN days ed ON ed.i = v.last_i + 1
        ),
        cur_security AS (
            SELECT days.d, v.security_id AS k, v.dim_security_id AS sk
            FROM dim_security v JOIN days
              ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
        )
        SELECT DATE '2026-03-03' AS dtf_day_id, c.sk AS dim_security_id, s.purchase_price, s.market_value, s.purchase_date
        FROM (SELECT DISTINCT * FROM securities WHERE extract_date = DATE '2026-03-03' AND security_id IS NOT NULL) s
        JOIN cur_security c ON c.d = DATE '2026-03-03' AND c.k = s.security_id

    )
    UNION ALL
SELECT count(*) AS n FROM (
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
        ),
        stg_security AS (
            SELECT s.d, s.security_id, s.security_type, s.partner_code, p.sk AS dim_partner_id
            FROM (SELECT DISTINCT extract_date AS d, security_id, security_type, partner_code FROM securities) s
            LEFT JOIN cur_partner p ON p.d = s.d AND p.k = s.partner_code
        ),
        run_security AS (
            SELECT s.*, days.i,
                   sum(CASE WHEN EXISTS (SELECT 1 FROM stg_security p JOIN days pd ON pd.d = p.d
                                         WHERE pd.i = days.i - 1 AND p.security_id = s.security_id AND p.security_type IS NOT DISTINCT FROM s.security_type AND p.partner_code IS NOT DISTINCT FROM s.partner_code AND p.dim_partner_id IS NOT DISTINCT FROM s.dim_partner_id)
                            THEN 0 ELSE 1 END)
                     OVER (PARTITION BY s.security_id ORDER BY days.i) AS run
            FROM stg_security s JOIN days ON days.d = s.d
        ),
        dim_security AS (
            SELECT row_number() OVER (ORDER BY first_i, security_id) AS dim_security_id, security_id, security_type, partner_code, dim_partner_id,
                   fd.d AS dtf_start_date, ed.d AS dtf_end_date,
                   CASE WHEN ed.d IS NULL THEN 'Y' ELSE 'N' END AS dtf_current_flag
            FROM (SELECT security_id, run, min(i) AS first_i, max(i) AS last_i, min(security_type) AS security_type, min(partner_code) AS partner_code, min(dim_partner_id) AS dim_partner_id
                  FROM run_security GROUP BY security_id, run) v
            JOIN days fd ON fd.i = v.first_i
            LEFT JOIN days ed ON ed.i = v.last_i + 1
        ),
        cur_security AS (
            SELECT days.d, v.security_id AS k, v.dim_security_id AS sk
            FROM dim_security v JOIN days
              ON v.dtf_start_date <= days.d AND (v.dtf_end_date IS NULL OR days.d < v.dtf_end_date)
        )
        SELECT DATE '2026-03-04' AS dtf_day_id, c.sk AS dim_security_id, s.purchase_price, s.market_value, s.purchase_date
        FROM (SELECT DISTINCT * FROM securities WHERE extract_date = DATE '2026-03-04' AND security_id IS NOT NULL) s
        JOIN cur_security c ON c.d = DATE '2026-03-04' AND c.k = s.security_id

    )
)
UNION ALL
SELECT 'fact_pd_payment_due' AS table_name, CAST(sum(n) AS BIGINT) AS row_count FROM (
    SELECT count(*) AS n FROM (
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
        ), loan_fact AS (
        SELECT DATE '2026-03-02' AS dtf_day_id, l.loan_id, c.sk AS dim_customer_id, l.collateral_id,
               k.collateral_type AS coll_type, k.description AS coll_description, r.sk AS dim_right_id,
               l.loan_type, l.interest_rate, l.loan_term, l.disbursement_date, l.maturity_date,
               l.disbursement_amount, l.outstanding_balance, l.industry_code, i.sk AS dim_industry_id,
               l.loan_status, l.payment_schedule, l.penalty_rate, l.penalty_spread, b.sk AS dim_branch_id,
               b.branch_name, l.created_at, l.update_at
        FROM (SELECT DISTINCT * EXCLUDE (extract_date) FROM loans WHERE extract_date = DATE '2026-03-02') l
        LEFT JOIN cur_customer c ON c.d = DATE '2026-03-02' AND c.k = l.customer_id
        LEFT JOIN cur_collateral k ON k.d = DATE '2026-03-02' AND k.k = l.collateral_id
        LEFT JOIN cur_collateral_right r ON r.d = DATE '2026-03-02' AND r.k = l.right_id
        LEFT JOIN cur_industry i ON i.d = DATE '2026-03-02' AND i.k = l.industry_code
        LEFT JOIN cur_branch b ON b.d = DATE '2026-03-02' AND b.k = l.opening_branch)
        SELECT DATE '2026-03-02' AS dtf_day_id, p.customer_id AS pd_customer_id, p.pd_account_id,
               f.maturity_date AS pd_maturity_date, p.pd_num_overdue_day, f.penalty_rate AS pd_rates_principle,
               f.penalty_spread AS pd_rates_interest, p.penalty_amt_principal, p.penalty_amt_interest,
               p.tot_penalty, p.pd_loan_type
        FROM (SELECT DISTINCT * FROM payment_dues WHERE extract_date = DATE '2026-03-02') p
        JOIN loan_fact f ON f.loan_id = p.pd_account_id AND f.loan_status = 'Overdue'

    )
    UNION ALL
SELECT count(*) AS n FROM (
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
        ), loan_fact AS (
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
        LEFT JOIN cur_branch b ON b.d = DATE '2026-03-03' AND b.k = l.opening_branch)
        SELECT DATE '2026-03-03' AS dtf_day_id, p.customer_id AS pd_customer_id, p.pd_account_id,
               f.maturity_date AS pd_maturity_date, p.pd_num_overdue_day, f.penalty_rate AS pd_rates_principle,
               f.penalty_spread AS pd_rates_interest, p.penalty_amt_principal, p.penalty_amt_interest,
               p.tot_penalty, p.pd_loan_type
        FROM (SELECT DISTINCT * FROM payment_dues WHERE extract_date = DATE '2026-03-03') p
        JOIN loan_fact f ON f.loan_id = p.pd_account_id AND f.loan_status = 'Overdue'

    )
    UNION ALL
SELECT count(*) AS n FROM (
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
        ), loan_fact AS (
        SELECT DATE '2026-03-04' AS dtf_day_id, l.loan_id, c.sk AS dim_customer_id, l.collateral_id,
               k.collateral_type AS coll_type, k.description AS coll_description, r.sk AS dim_right_id,
               l.loan_type, l.interest_rate, l.loan_term, l.disbursement_date, l.maturity_date,
               l.disbursement_amount, l.outstanding_balance, l.industry_code, i.sk AS dim_industry_id,
               l.loan_status, l.payment_schedule, l.penalty_rate, l.penalty_spread, b.sk AS dim_branch_id,
               b.branch_name, l.created_at, l.update_at
        FROM (SELECT DISTINCT * EXCLUDE (extract_date) FROM loans WHERE extract_date = DATE '2026-03-04') l
        LEFT JOIN cur_customer c ON c.d = DATE '2026-03-04' AND c.k = l.customer_id
        LEFT JOIN cur_collateral k ON k.d = DATE '2026-03-04' AND k.k = l.collateral_id
        LEFT JOIN cur_collateral_right r ON r.d = DATE '2026-03-04' AND r.k = l.right_id
        LEFT JOIN cur_industry i ON i.d = DATE '2026-03-04' AND i.k = l.industry_code
        LEFT JOIN cur_branch b ON b.d = DATE '2026-03-04' AND b.k = l.opening_branch)
        SELECT DATE '2026-03-04' AS dtf_day_id, p.customer_id AS pd_customer_id, p.pd_account_id,
               f.maturity_date AS pd_maturity_date, p.pd_num_overdue_day, f.penalty_rate AS pd_rates_principle,
               f.penalty_spread AS pd_rates_interest, p.penalty_amt_principal, p.penalty_amt_interest,
               p.tot_penalty, p.pd_loan_type
        FROM (SELECT DISTINCT * FROM payment_dues WHERE extract_date = DATE '2026-03-04') p
        JOIN loan_fact f ON f.loan_id = p.pd_account_id AND f.loan_status = 'Overdue'

    )
)
