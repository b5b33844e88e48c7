"""Reference SQL (DuckDB dialect) for the reports whose result SQL can state.

These are independent restatements of the reports, used to test them: each
runs over views named like the raw tables (bank_users, cards, card_txns,
mcc_docs, fraud_label_docs) and must give the same rows as the Spark report.
The shared prefix types and cleans the raw tables with the same rules as
the library, written from their definitions rather than from its code.
"""

from __future__ import annotations

from paysift.sources import schemas


def _whole(x: str) -> str:
    """Signed whole part of decimal text, cut toward zero; NULL if not decimal text."""
    return (f"CASE WHEN regexp_full_match({x}, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*') "
            f"THEN TRY_CAST(regexp_extract({x}, '^\\s*([+-]?)', 1) || "
            f"CASE WHEN regexp_extract({x}, '^\\s*[+-]?(\\d*)', 1) = '' THEN '0' "
            f"ELSE regexp_extract({x}, '^\\s*[+-]?(\\d*)', 1) END AS INTEGER) END")


def _money(x: str) -> str:
    return _whole(f"replace({x}, '$', '')")


def _int_text(x: str) -> str:
    return f"TRY_CAST(regexp_extract({x}, '^\\s*([+-]?\\d+)\\s*$', 1) AS INTEGER)"


def _part(x: str, i: int) -> str:
    return _whole(f"string_split({x}, '/')[{i}]")


def _utc(ts: str) -> str:
    return f"({ts} AT TIME ZONE 'UTC')"


def _age_band(a: str) -> str:
    return (f"CASE WHEN {a} < 30 THEN 'Under 30' WHEN {a} < 50 THEN '30-49' "
            f"WHEN {a} < 65 THEN '50-64' ELSE '65+' END")


INPUTS = f"""
WITH
users_s AS (
  SELECT id, current_age, retirement_age, birth_year, birth_month, gender, address,
         {_int_text('latitude')} AS latitude, {_int_text('longitude')} AS longitude,
         per_capita_income, yearly_income, total_debt, credit_score, num_credit_cards
  FROM bank_users),
users_c AS (
  SELECT id, current_age, retirement_age, birth_year, birth_month,
         CASE gender WHEN 'Male' THEN 'M' WHEN 'Female' THEN 'F' ELSE gender END AS gender,
         address, latitude, longitude,
         {_money('per_capita_income')} AS per_capita_income, {_money('yearly_income')} AS yearly_income,
         {_money('total_debt')} AS total_debt, credit_score, num_credit_cards
  FROM users_s),
cards_s AS (
  SELECT id, client_id, card_brand, card_type, {_int_text('card_number')} AS card_number, expires,
         {_int_text('cvv')} AS cvv, has_chip, num_cards_issued, credit_limit, acct_open_date,
         year_pin_last_changed, card_on_dark_web
  FROM cards),
cards_c AS (
  SELECT id, client_id, card_brand, card_type, card_number, expires, cvv,
         CASE has_chip WHEN 'YES' THEN true WHEN 'NO' THEN false END AS has_chip,
         num_cards_issued, replace(credit_limit, '$', '') AS credit_limit, acct_open_date,
         year_pin_last_changed,
         CASE card_on_dark_web WHEN 'Yes' THEN true WHEN 'No' THEN false END AS card_on_dark_web,
         {_part('expires', 1)} AS month_expires, {_part('expires', 2)} AS year_expires,
         {_part('acct_open_date', 1)} AS month_acct_open, {_part('acct_open_date', 2)} AS year_acct_open
  FROM cards_s),
tx_s AS (
  SELECT id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city, merchant_state,
         {_int_text('zip')} AS zip, mcc, errors
  FROM card_txns),
tx_c AS (
  SELECT id, date, client_id, card_id, {_money('amount')} AS amount, use_chip, merchant_id, merchant_city,
         merchant_state, zip, mcc, errors
  FROM tx_s),
code_entries AS (
  SELECT d.doc_name, j.id AS pos, j.key AS mcc_code, j.value ->> '$' AS description
  FROM mcc_docs d, json_each(d.body) j),
codes AS (
  SELECT mcc_code, arg_max(description, (doc_name, pos)) AS description
  FROM code_entries GROUP BY mcc_code),
code_values AS (
  SELECT {_whole('mcc_code')} AS code_value, description FROM codes),
label_entries AS (
  SELECT d.doc_name, j.id AS pos, j.key AS transaction_id, j.value ->> '$' AS label
  FROM fraud_label_docs d, json_each(json_extract(d.body, '$.target')) j),
labels AS (
  SELECT transaction_id, arg_max(label, (doc_name, pos)) AS label
  FROM label_entries GROUP BY transaction_id),
tx_cat AS (
  SELECT t.*, v.description FROM tx_c t LEFT JOIN code_values v ON t.mcc = v.code_value),
flagship AS (
  SELECT v.description, u.gender, CAST(sum(t.amount) AS BIGINT) AS total_spent
  FROM tx_c t LEFT JOIN code_values v ON t.mcc = v.code_value JOIN users_c u ON t.client_id = u.id
  GROUP BY ALL)
"""

STAGE_USERS = "SELECT * FROM users_s"
STAGE_CARDS = "SELECT * FROM cards_s"
STAGE_TRANSACTIONS = "SELECT * FROM tx_s"
STAGE_MCC_CODES = "SELECT * FROM codes"
STAGE_FRAUD_LABELS = "SELECT * FROM labels"
CLEAN_USERS = "SELECT * FROM users_c"
CLEAN_CARDS = "SELECT * FROM cards_c"
CLEAN_TRANSACTIONS = "SELECT * FROM tx_c"
TRANSACTIONS_WITH_CATEGORY = "SELECT * FROM tx_cat"
TRANSACTIONS_WITH_CUSTOMER = """
SELECT t.*, u.* EXCLUDE (id) FROM tx_c t JOIN users_c u ON t.client_id = u.id"""

RETIRE_INSIGHTS = """
SELECT id, current_age, retirement_age, retirement_age - current_age AS years_to_retirement FROM users_c"""

LOW_CREDIT_HIGH_INCOME = """
SELECT id, yearly_income, credit_score, total_debt FROM users_c
WHERE credit_score < 650 AND yearly_income > 60000"""

USER_LEVEL_RISK = """
SELECT *, CASE WHEN debt_to_income_ratio > 0.6 THEN 'High Risk' WHEN debt_to_income_ratio > 0.4
               THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level
FROM (SELECT *, CAST(total_debt AS DOUBLE) / nullif(yearly_income, 0) AS debt_to_income_ratio FROM users_c)"""

RISK_SUMMARY = f"""
SELECT risk_level, count(*) AS num_users, avg(credit_score) AS avg_credit_score
FROM ({USER_LEVEL_RISK}) GROUP BY risk_level"""

AGE_INSIGHTS = f"""
SELECT {_age_band('current_age')} AS age_group, count(*) AS num_users, avg(yearly_income) AS avg_income,
       avg(total_debt) AS avg_debt, avg(num_credit_cards) AS avg_num_cards, avg(credit_score) AS avg_credit_score
FROM users_c GROUP BY 1 ORDER BY 1"""

TOTAL_SPENT_BY_CATEGORY_GENDER = """
SELECT * FROM flagship ORDER BY description ASC NULLS FIRST, gender ASC NULLS FIRST"""

TOTAL_SPENT_EXACT_MONEY = """
SELECT v.description, u.gender, CAST(sum(
         CASE WHEN regexp_full_match(replace(replace(t.amount, '$', ''), ',', ''), '\\s*[+-]?\\d+(\\.\\d{1,2})?\\s*')
              THEN CAST(trim(replace(replace(t.amount, '$', ''), ',', '')) AS DECIMAL(18,2)) END) AS DECIMAL(28,2))
       AS total_spent
FROM tx_s t LEFT JOIN code_values v ON t.mcc = v.code_value JOIN users_c u ON t.client_id = u.id
GROUP BY ALL ORDER BY 1 ASC NULLS FIRST, 2 ASC NULLS FIRST"""

MONTHLY_SPEND_BY_CATEGORY = f"""
SELECT CAST(date_trunc('month', {_utc('date')}) AS DATE) AS month, description, count(*) AS payments,
       CAST(sum(amount) AS BIGINT) AS total_spent
FROM tx_cat WHERE date IS NOT NULL GROUP BY ALL"""

SPEND_BY_MERCHANT_STATE = """
SELECT merchant_state, count(*) AS payments, CAST(sum(amount) AS BIGINT) AS total_spent,
       count(DISTINCT client_id) AS distinct_clients
FROM tx_c GROUP BY merchant_state"""

TOP_MERCHANTS_BY_SPEND = """
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, merchant_id) AS INTEGER) AS rank, *
FROM (SELECT merchant_id, CAST(sum(amount) AS BIGINT) AS total_spent, count(*) AS payments
      FROM tx_c GROUP BY merchant_id HAVING sum(amount) IS NOT NULL)
QUALIFY rank <= 100"""

CLIENT_SPEND_SUMMARY = """
SELECT client_id, count(*) AS payments, CAST(sum(amount) AS BIGINT) AS total_spent, avg(amount) AS avg_amount,
       min(date) AS first_payment, max(date) AS last_payment, count(DISTINCT merchant_id) AS distinct_merchants
FROM tx_c WHERE client_id IS NOT NULL GROUP BY client_id"""

CLIENT_MONTHLY_SPEND = f"""
SELECT *, total_spent - lag(total_spent) OVER (PARTITION BY client_id ORDER BY month) AS change_from_previous
FROM (SELECT client_id, CAST(date_trunc('month', {_utc('date')}) AS DATE) AS month, count(*) AS payments,
             CAST(sum(amount) AS BIGINT) AS total_spent
      FROM tx_c WHERE client_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL)"""

_MODE = "lower(regexp_replace(use_chip, '^\\s+|\\s+$', '', 'g'))"

SPEND_BY_CHIP_MODE = f"""
SELECT {_MODE} AS entry_mode, count(*) AS payments, CAST(sum(amount) AS BIGINT) AS total_spent,
       avg(amount) AS avg_amount
FROM tx_c GROUP BY 1"""

REFUNDS_BY_CATEGORY = """
SELECT description, count(amount) AS priced_payments, count(*) FILTER (WHERE amount < 0) AS refunds,
       CAST(-coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS refunded,
       CAST(count(*) FILTER (WHERE amount < 0) AS DOUBLE) / nullif(count(amount), 0) AS refund_share
FROM tx_cat GROUP BY description"""

SPEND_PIVOT_GENDER_BY_CATEGORY = """
SELECT description,
       CAST(sum(total_spent) FILTER (WHERE gender = 'M') AS BIGINT) AS spent_m,
       CAST(sum(total_spent) FILTER (WHERE gender = 'F') AS BIGINT) AS spent_f,
       CAST(sum(total_spent) FILTER (WHERE gender IS NULL OR gender NOT IN ('M', 'F')) AS BIGINT) AS spent_other
FROM flagship GROUP BY description"""

SPEND_ROLLUP_STATE_CITY = """
SELECT CASE grouping(merchant_state, merchant_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       merchant_state, merchant_city, count(*) AS payments, CAST(sum(amount) AS BIGINT) AS total_spent
FROM tx_c GROUP BY ROLLUP (merchant_state, merchant_city)"""

SPEND_CUBE_GENDER_AGE_CHIP = f"""
SELECT u.gender, {_age_band('u.current_age')} AS age_group,
       lower(regexp_replace(t.use_chip, '^\\s+|\\s+$', '', 'g')) AS entry_mode,
       CAST(grouping(u.gender, age_group, entry_mode) AS INTEGER) AS grouping_id,
       count(*) AS payments, CAST(sum(t.amount) AS BIGINT) AS total_spent
FROM tx_c t JOIN users_c u ON t.client_id = u.id
GROUP BY CUBE (u.gender, age_group, entry_mode)"""

CATEGORY_SHARE_WITHIN_GENDER = """
SELECT description, gender, total_spent, CAST(sum(total_spent) OVER (PARTITION BY gender) AS BIGINT) AS gender_total,
       CAST(total_spent AS DOUBLE) / nullif(sum(total_spent) OVER (PARTITION BY gender), 0) AS share
FROM flagship WHERE total_spent IS NOT NULL"""

YEARLY_CATEGORY_GROWTH = f"""
SELECT a.year, a.description, a.total_spent, b.total_spent AS previous_total,
       CAST(a.total_spent - b.total_spent AS DOUBLE) / nullif(b.total_spent, 0) AS growth
FROM (SELECT CAST(year({_utc('date')}) AS INTEGER) AS year, description, CAST(sum(amount) AS BIGINT) AS total_spent
      FROM tx_cat WHERE date IS NOT NULL GROUP BY ALL) a
LEFT JOIN (SELECT CAST(year({_utc('date')}) AS INTEGER) AS year, description,
                  CAST(sum(amount) AS BIGINT) AS total_spent
           FROM tx_cat WHERE date IS NOT NULL GROUP BY ALL) b
  ON b.year = a.year - 1 AND b.description IS NOT DISTINCT FROM a.description"""

HOURLY_WEEKDAY_PROFILE = f"""
SELECT CAST(isodow({_utc('date')}) AS INTEGER) AS weekday, CAST(hour({_utc('date')}) AS INTEGER) AS hour,
       count(*) AS payments, CAST(sum(amount) AS BIGINT) AS total_spent, avg(amount) AS avg_amount
FROM tx_c WHERE date IS NOT NULL GROUP BY ALL"""

TOP_CLIENTS_PER_CATEGORY = """
SELECT description, CAST(row_number() OVER (PARTITION BY description ORDER BY total_spent DESC, client_id)
       AS INTEGER) AS rank, client_id, total_spent
FROM (SELECT description, client_id, CAST(sum(amount) AS BIGINT) AS total_spent FROM tx_cat
      WHERE client_id IS NOT NULL AND description IS NOT NULL GROUP BY ALL HAVING sum(amount) IS NOT NULL)
QUALIFY rank <= 5"""

TOP_CATEGORIES_PER_AGE_GROUP = f"""
SELECT age_group, CAST(row_number() OVER (PARTITION BY age_group ORDER BY total_spent DESC, description)
       AS INTEGER) AS rank, description, total_spent
FROM (SELECT {_age_band('u.current_age')} AS age_group, v.description, CAST(sum(t.amount) AS BIGINT) AS total_spent
      FROM tx_c t LEFT JOIN code_values v ON t.mcc = v.code_value JOIN users_c u ON t.client_id = u.id
      WHERE v.description IS NOT NULL GROUP BY ALL HAVING sum(t.amount) IS NOT NULL)
QUALIFY rank <= 3"""

CLIENT_CATEGORY_AFFINITY = """
SELECT client_id, description AS top_description, spent AS top_spent, total_spent,
       CAST(spent AS DOUBLE) / nullif(total_spent, 0) AS share
FROM (SELECT client_id, description, CAST(sum(amount) AS BIGINT) AS spent,
             CAST(sum(sum(amount)) OVER (PARTITION BY client_id) AS BIGINT) AS total_spent
      FROM tx_cat WHERE client_id IS NOT NULL AND description IS NOT NULL AND amount IS NOT NULL
      GROUP BY client_id, description)
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY spent DESC, description) = 1"""

ERROR_TYPE_COUNTS = """
SELECT error_name, count(*) AS payments, count(DISTINCT card_id) AS distinct_cards
FROM (SELECT DISTINCT id_row, card_id, error_name FROM (
        SELECT row_number() OVER () AS id_row, card_id,
               unnest(list_transform(string_split(errors, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')))
               AS error_name
        FROM card_txns WHERE errors IS NOT NULL))
WHERE error_name <> '' GROUP BY error_name"""

ERROR_RATE_BY_CATEGORY = """
SELECT description, count(*) AS payments,
       count(*) FILTER (WHERE errors IS NOT NULL AND regexp_replace(errors, '\\s', '', 'g') <> '') AS with_errors,
       CAST(count(*) FILTER (WHERE errors IS NOT NULL AND regexp_replace(errors, '\\s', '', 'g') <> '') AS DOUBLE)
         / count(*) AS error_rate
FROM tx_cat GROUP BY description"""

CARD_UTILIZATION_MONTHLY = f"""
SELECT m.card_id, m.month, m.total_spent, l.credit_limit,
       CAST(m.total_spent AS DOUBLE) / nullif(l.credit_limit, 0) AS utilization
FROM (SELECT card_id, CAST(date_trunc('month', {_utc('date')}) AS DATE) AS month,
             CAST(sum(amount) AS BIGINT) AS total_spent
      FROM tx_c WHERE date IS NOT NULL GROUP BY ALL) m
JOIN (SELECT id, {_money('credit_limit')} AS credit_limit FROM cards) l ON l.id = m.card_id"""

CARDS_BY_EXPIRY_MONTH = """
SELECT year_expires, month_expires, count(*) AS cards, count(DISTINCT client_id) AS customers,
       year_expires * 12 + month_expires < 2020 * 12 + 1 AS expired
FROM cards_c WHERE month_expires BETWEEN 1 AND 12 AND year_expires >= 1000 GROUP BY ALL"""

DARK_WEB_EXPOSURE = """
SELECT c.client_id, count(*) AS flagged_cards, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS payments,
       CAST(sum(p.s) AS BIGINT) AS total_spent
FROM cards_c c LEFT JOIN (SELECT card_id, count(*) AS n, sum(amount) AS s FROM tx_c GROUP BY card_id) p
  ON p.card_id = c.id
WHERE c.card_on_dark_web GROUP BY c.client_id"""

SWIPES_ON_CHIP_CARDS = f"""
SELECT c.id AS card_id, c.client_id, p.n AS swipes, CAST(p.s AS BIGINT) AS total_spent
FROM cards_c c JOIN (SELECT card_id, count(*) AS n, sum(amount) AS s FROM tx_c
                     WHERE {_MODE} = 'swipe transaction' GROUP BY card_id) p ON p.card_id = c.id
WHERE c.has_chip"""

CARD_PROFILE_PER_CUSTOMER = f"""
SELECT u.id, count(c.id) AS cards, count(c.id) FILTER (WHERE c.card_type = 'Credit') AS credit_cards,
       count(c.id) FILTER (WHERE starts_with(c.card_type, 'Debit')) AS debit_cards,
       CAST(sum({_money('c.credit_limit')}) AS BIGINT) AS total_limit, min(c.year_acct_open) AS first_open_year,
       bool_or(c.card_on_dark_web) AS any_dark_web
FROM bank_users u LEFT JOIN cards_c c ON c.client_id = u.id GROUP BY u.id"""

CARD_COUNT_MISMATCH = """
SELECT u.id, u.num_credit_cards AS stated, count(c.id) AS on_file, count(c.id) - u.num_credit_cards AS difference
FROM bank_users u LEFT JOIN cards c ON c.client_id = u.id
WHERE u.num_credit_cards IS NOT NULL GROUP BY u.id, u.num_credit_cards
HAVING count(c.id) <> u.num_credit_cards"""

MASKED_CARD_EXPORT = """
SELECT id, client_id, card_brand, card_type, expires,
       CASE WHEN length(regexp_replace(card_number, '^\\s+|\\s+$', '', 'g')) >= 4
            THEN right(regexp_replace(card_number, '^\\s+|\\s+$', '', 'g'), 4) END AS card_last4
FROM cards"""

INCOME_BAND_SPEND = """
SELECT income_band, count(DISTINCT client_id) AS customers, count(*) AS payments,
       CAST(sum(amount) AS BIGINT) AS total_spent,
       CAST(sum(amount) AS DOUBLE) / count(DISTINCT client_id) AS spend_per_customer
FROM (SELECT t.client_id, t.amount,
             CASE WHEN u.yearly_income IS NULL THEN 'unknown' WHEN u.yearly_income >= 100000 THEN '100k+'
                  WHEN u.yearly_income >= 60000 THEN '60k-100k' WHEN u.yearly_income >= 30000 THEN '30k-60k'
                  ELSE 'under 30k' END AS income_band
      FROM tx_c t JOIN users_c u ON t.client_id = u.id)
GROUP BY income_band"""

DEBT_TO_INCOME_HISTOGRAM = f"""
SELECT CASE WHEN debt_to_income_ratio >= 3.0 THEN 3.0 ELSE floor(debt_to_income_ratio * 10) / 10 END
         AS bucket_low,
       count(*) AS customers, avg(credit_score) AS avg_credit_score
FROM ({USER_LEVEL_RISK}) GROUP BY 1"""

RETIREMENT_HORIZON_SEGMENTS = """
SELECT CASE WHEN y IS NULL THEN 'unknown' WHEN y <= 0 THEN 'retired' WHEN y <= 10 THEN '1-10'
            WHEN y <= 20 THEN '11-20' WHEN y <= 30 THEN '21-30' ELSE '31+' END AS horizon,
       count(*) AS customers, avg(yearly_income) AS avg_income, avg(total_debt) AS avg_debt,
       avg(credit_score) AS avg_credit_score
FROM (SELECT *, retirement_age - current_age AS y FROM users_c) GROUP BY 1"""

INACTIVE_CARDS = """
SELECT c.id AS card_id, c.client_id, l.last_payment,
       CAST(floor(epoch(TIMESTAMPTZ '2020-01-01 00:00:00+00' - l.last_payment) / 86400) AS INTEGER) AS days_inactive
FROM cards c LEFT JOIN (SELECT card_id, max(date) AS last_payment FROM card_txns
                        WHERE date < TIMESTAMPTZ '2020-01-01 00:00:00+00' GROUP BY card_id) l ON l.card_id = c.id
WHERE l.last_payment IS NULL OR l.last_payment < TIMESTAMPTZ '2020-01-01 00:00:00+00' - INTERVAL 90 DAY"""

MERCHANT_PROFILE = f"""
SELECT b.*, m.main_mcc FROM (
  SELECT merchant_id, count(*) AS payments, count(DISTINCT client_id) AS distinct_clients,
         CAST(sum(amount) AS BIGINT) AS total_spent, avg(amount) AS avg_amount,
         avg(CASE WHEN {_MODE} = 'online transaction' THEN 1.0 ELSE 0.0 END) AS online_share
  FROM tx_c GROUP BY merchant_id) b
LEFT JOIN (SELECT merchant_id, arg_max(mcc, (n, -mcc)) AS main_mcc
           FROM (SELECT merchant_id, mcc, count(*) AS n FROM tx_c WHERE mcc IS NOT NULL GROUP BY ALL)
           GROUP BY merchant_id) m USING (merchant_id)"""

EXACT_AMOUNT_MEDIAN_BY_CATEGORY = """
SELECT description, count(*) AS payments, CAST(quantile_cont(amount, 0.5) AS DOUBLE) AS median_amount
FROM tx_cat WHERE amount IS NOT NULL GROUP BY description"""

VALIDATE_TRANSACTIONS = """
SELECT id, len(reasons) = 0 AS is_valid, reasons FROM (
  SELECT t.id, list_filter([
      CASE WHEN t.date IS NULL THEN 'missing_date' END,
      CASE WHEN t.amount IS NULL THEN 'bad_amount' END,
      CASE WHEN u.id IS NULL THEN 'unknown_client' END,
      CASE WHEN c.id IS NULL THEN 'unknown_card' END,
      CASE WHEN v.code_value IS NULL THEN 'unknown_mcc' END], lambda x: x IS NOT NULL) AS reasons
  FROM tx_c t
  LEFT JOIN (SELECT DISTINCT id FROM bank_users) u ON u.id = t.client_id
  LEFT JOIN (SELECT DISTINCT id FROM cards) c ON c.id = t.card_id
  LEFT JOIN (SELECT DISTINCT code_value FROM code_values WHERE code_value IS NOT NULL) v ON v.code_value = t.mcc)"""

MCC_DICTIONARY_AUDIT = f"""
SELECT k.mcc_code, c.description, CAST(k.occurrences AS INTEGER) AS occurrences,
       {_whole('k.mcc_code')} AS code_value,
       count(*) OVER (PARTITION BY c.description) AS sharing_codes,
       coalesce(p.n, 0) AS payment_rows
FROM (SELECT mcc_code, count(*) AS occurrences FROM code_entries GROUP BY mcc_code) k
JOIN codes c USING (mcc_code)
LEFT JOIN (SELECT mcc, count(*) AS n FROM card_txns WHERE mcc IS NOT NULL GROUP BY mcc) p
  ON p.mcc = {_whole('k.mcc_code')}"""

PARSE_USER_MONEY = "SELECT id, per_capita_income, yearly_income, total_debt FROM users_c"
PARSE_TRANSACTION_AMOUNT = f"SELECT id, amount AS amount_text, {_money('amount')} AS amount FROM card_txns"
STRIP_CREDIT_LIMIT = "SELECT id, credit_limit FROM cards_c"
RECODE_GENDER = """
SELECT id, gender AS gender_text, CASE gender WHEN 'Male' THEN 'M' WHEN 'Female' THEN 'F' ELSE gender END AS gender
FROM bank_users"""
SPLIT_CARD_EXPIRY = "SELECT id, expires, month_expires, year_expires FROM cards_c"
SPLIT_ACCOUNT_OPEN = "SELECT id, acct_open_date, month_acct_open, year_acct_open FROM cards_c"
FLAG_HAS_CHIP = """
SELECT id, has_chip AS has_chip_text, CASE has_chip WHEN 'YES' THEN true WHEN 'NO' THEN false END AS has_chip
FROM cards"""
FLAG_DARK_WEB = """
SELECT id, card_on_dark_web AS card_on_dark_web_text,
       CASE card_on_dark_web WHEN 'Yes' THEN true WHEN 'No' THEN false END AS card_on_dark_web
FROM cards"""
CAST_MCC_KEY = f"SELECT mcc_code, {_whole('mcc_code')} AS code_value, description FROM codes"
YEARS_TO_RETIREMENT = "SELECT id, retirement_age - current_age AS years_to_retirement FROM users_c"
AGE_BAND = f"SELECT id, current_age, {_age_band('current_age')} AS age_group FROM users_c"
DEBT_TO_INCOME = f"SELECT id, total_debt, yearly_income, debt_to_income_ratio FROM ({USER_LEVEL_RISK})"
RISK_TIER = f"SELECT id, debt_to_income_ratio, risk_level FROM ({USER_LEVEL_RISK})"
SORT_CATEGORY_GENDER = """
SELECT *, row_number() OVER (ORDER BY description ASC NULLS FIRST, gender ASC NULLS FIRST) AS position
FROM flagship ORDER BY position"""
SORT_AGE_GROUP = f"SELECT *, row_number() OVER (ORDER BY age_group) AS position FROM ({AGE_INSIGHTS}) ORDER BY position"


def _profile(table: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        blank = (f"count(*) FILTER (WHERE typeof({c}) = 'VARCHAR' AND {c} IS NOT NULL "
                 f"AND regexp_replace(CAST({c} AS VARCHAR), '\\s', '', 'g') = '')")
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                     f"count(*) - count({c}) AS null_count, {blank} AS blank_count, "
                     f"count(DISTINCT {c}) AS distinct_count FROM {table}")
    return " UNION ALL ".join(parts)


COLUMN_PROFILE = " UNION ALL ".join([
    _profile("bank_users", schemas.names(schemas.USERS)),
    _profile("cards", schemas.names(schemas.CARDS)),
    _profile("card_txns", schemas.names(schemas.TRANSACTIONS)),
])

ORPHAN_REFERENCE_REPORT = """
SELECT k.check_name, coalesce(h.rows, 0) AS rows, coalesce(h.distinct_ids, 0) AS distinct_ids
FROM (VALUES ('null_client'), ('unknown_client'), ('unknown_card'), ('card_of_other_client'), ('null_mcc'),
             ('unknown_mcc'), ('card_without_customer')) k(check_name)
LEFT JOIN (
  SELECT check_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM (
    SELECT t.id, unnest(list_filter([
        CASE WHEN t.client_id IS NULL THEN 'null_client' END,
        CASE WHEN t.client_id IS NOT NULL AND u.id IS NULL THEN 'unknown_client' END,
        CASE WHEN c.id IS NULL THEN 'unknown_card' END,
        CASE WHEN c.id IS NOT NULL AND t.client_id IS NOT NULL AND c.client_id <> t.client_id
             THEN 'card_of_other_client' END,
        CASE WHEN t.mcc IS NULL THEN 'null_mcc' END,
        CASE WHEN t.mcc IS NOT NULL AND v.code_value IS NULL THEN 'unknown_mcc' END], lambda x: x IS NOT NULL))
      AS check_name
    FROM card_txns t
    LEFT JOIN (SELECT DISTINCT id FROM bank_users) u ON u.id = t.client_id
    LEFT JOIN cards c ON c.id = t.card_id
    LEFT JOIN (SELECT DISTINCT code_value FROM code_values WHERE code_value IS NOT NULL) v ON v.code_value = t.mcc
    UNION ALL
    SELECT c.id, 'card_without_customer' FROM cards c LEFT JOIN (SELECT DISTINCT id FROM bank_users) u
      ON u.id = c.client_id WHERE u.id IS NULL)
  GROUP BY check_name) h USING (check_name)"""

LABEL_DOCS_AUDIT = """
SELECT * FROM (
WITH docs AS (
  SELECT doc_name, body, coalesce(json_type(json_extract(body, '$.target')) = 'OBJECT', false) AS has_target
  FROM fraud_label_docs),
pairs AS (
  SELECT d.doc_name, j.id AS pos, j.key, j.value ->> '$' AS label
  FROM docs d, json_each(json_extract(d.body, '$.target')) j WHERE d.has_target),
keys AS (
  SELECT doc_name, key, count(*) AS writes, arg_max(label, pos) AS label FROM pairs GROUP BY doc_name, key),
per_doc AS (
  SELECT doc_name, sum(writes) AS pairs, count(*) AS distinct_keys, count(*) FILTER (WHERE writes > 1) AS repeated_keys,
         count(*) FILTER (WHERE lower(trim(label)) = 'yes') AS yes_labels,
         count(*) FILTER (WHERE lower(trim(label)) = 'no') AS no_labels,
         count(*) FILTER (WHERE label IS NULL OR lower(trim(label)) NOT IN ('yes', 'no')) AS other_labels,
         count(*) FILTER (WHERE key NOT IN (SELECT DISTINCT CAST(id AS VARCHAR) FROM card_txns)) AS unmatched_keys
  FROM keys GROUP BY doc_name)
SELECT d.doc_name, d.has_target,
       CAST(coalesce(p.pairs, 0) AS BIGINT) AS pairs, coalesce(p.distinct_keys, 0) AS distinct_keys,
       coalesce(p.repeated_keys, 0) AS repeated_keys, coalesce(p.yes_labels, 0) AS yes_labels,
       coalesce(p.no_labels, 0) AS no_labels, coalesce(p.other_labels, 0) AS other_labels,
       coalesce(p.unmatched_keys, 0) AS unmatched_keys
FROM docs d LEFT JOIN per_doc p USING (doc_name))"""


def reference_queries() -> dict[str, str]:
    """Report name -> full DuckDB query (shared prefix plus the report's SELECT)."""
    bodies = {
        "stage_users": STAGE_USERS,
        "stage_cards": STAGE_CARDS,
        "stage_transactions": STAGE_TRANSACTIONS,
        "stage_mcc_codes": STAGE_MCC_CODES,
        "stage_fraud_labels": STAGE_FRAUD_LABELS,
        "clean_users": CLEAN_USERS,
        "clean_cards": CLEAN_CARDS,
        "clean_transactions": CLEAN_TRANSACTIONS,
        "transactions_with_category": TRANSACTIONS_WITH_CATEGORY,
        "transactions_with_customer": TRANSACTIONS_WITH_CUSTOMER,
        "retire_insights": RETIRE_INSIGHTS,
        "low_credit_high_income": LOW_CREDIT_HIGH_INCOME,
        "user_level_risk": USER_LEVEL_RISK,
        "risk_summary": RISK_SUMMARY,
        "age_insights": AGE_INSIGHTS,
        "total_spent_by_category_gender": TOTAL_SPENT_BY_CATEGORY_GENDER,
        "total_spent_exact_money": TOTAL_SPENT_EXACT_MONEY,
        "monthly_spend_by_category": MONTHLY_SPEND_BY_CATEGORY,
        "spend_by_merchant_state": SPEND_BY_MERCHANT_STATE,
        "top_merchants_by_spend": TOP_MERCHANTS_BY_SPEND,
        "client_spend_summary": CLIENT_SPEND_SUMMARY,
        "client_monthly_spend": CLIENT_MONTHLY_SPEND,
        "spend_by_chip_mode": SPEND_BY_CHIP_MODE,
        "refunds_by_category": REFUNDS_BY_CATEGORY,
        "spend_pivot_gender_by_category": SPEND_PIVOT_GENDER_BY_CATEGORY,
        "spend_rollup_state_city": SPEND_ROLLUP_STATE_CITY,
        "spend_cube_gender_age_chip": SPEND_CUBE_GENDER_AGE_CHIP,
        "category_share_within_gender": CATEGORY_SHARE_WITHIN_GENDER,
        "yearly_category_growth": YEARLY_CATEGORY_GROWTH,
        "hourly_weekday_profile": HOURLY_WEEKDAY_PROFILE,
        "top_clients_per_category": TOP_CLIENTS_PER_CATEGORY,
        "top_categories_per_age_group": TOP_CATEGORIES_PER_AGE_GROUP,
        "client_category_affinity": CLIENT_CATEGORY_AFFINITY,
        "error_type_counts": ERROR_TYPE_COUNTS,
        "error_rate_by_category": ERROR_RATE_BY_CATEGORY,
        "card_utilization_monthly": CARD_UTILIZATION_MONTHLY,
        "cards_by_expiry_month": CARDS_BY_EXPIRY_MONTH,
        "dark_web_exposure": DARK_WEB_EXPOSURE,
        "swipes_on_chip_cards": SWIPES_ON_CHIP_CARDS,
        "card_profile_per_customer": CARD_PROFILE_PER_CUSTOMER,
        "card_count_mismatch": CARD_COUNT_MISMATCH,
        "masked_card_export": MASKED_CARD_EXPORT,
        "income_band_spend": INCOME_BAND_SPEND,
        "debt_to_income_histogram": DEBT_TO_INCOME_HISTOGRAM,
        "retirement_horizon_segments": RETIREMENT_HORIZON_SEGMENTS,
        "inactive_cards": INACTIVE_CARDS,
        "merchant_profile": MERCHANT_PROFILE,
        "exact_amount_median_by_category": EXACT_AMOUNT_MEDIAN_BY_CATEGORY,
        "validate_transactions": VALIDATE_TRANSACTIONS,
        "mcc_dictionary_audit": MCC_DICTIONARY_AUDIT,
        "parse_user_money": PARSE_USER_MONEY,
        "parse_transaction_amount": PARSE_TRANSACTION_AMOUNT,
        "strip_credit_limit": STRIP_CREDIT_LIMIT,
        "recode_gender": RECODE_GENDER,
        "split_card_expiry": SPLIT_CARD_EXPIRY,
        "split_account_open": SPLIT_ACCOUNT_OPEN,
        "flag_has_chip": FLAG_HAS_CHIP,
        "flag_dark_web": FLAG_DARK_WEB,
        "cast_mcc_key": CAST_MCC_KEY,
        "years_to_retirement": YEARS_TO_RETIREMENT,
        "age_band": AGE_BAND,
        "debt_to_income": DEBT_TO_INCOME,
        "risk_tier": RISK_TIER,
        "sort_category_gender": SORT_CATEGORY_GENDER,
        "sort_age_group": SORT_AGE_GROUP,
        "join_transactions_mcc": TRANSACTIONS_WITH_CATEGORY,
        "join_transactions_users": TRANSACTIONS_WITH_CUSTOMER,
        "column_profile": COLUMN_PROFILE,
        "orphan_reference_report": ORPHAN_REFERENCE_REPORT,
        "label_docs_audit": LABEL_DOCS_AUDIT,
    }
    return {name: INPUTS + body for name, body in bodies.items()}
