"""Independent DuckDB SQL for the silver, gold and insight tables, used to cross-check the Spark plans.

Each constant is one standalone statement over the stored bronze table ``raw_customers`` and the
seven lookup tables, registered as views under those names. The statements restate the same
rules in DuckDB's dialect (regular expressions, JSON functions, integer rounding), so a mistake
has to be made twice, in two engines, to go unnoticed. The as-of day is 2025-06-30 and the run
timestamp that day's midnight UTC.
"""

from __future__ import annotations

AS_OF = "DATE '2025-06-30'"
RUN_TS = "TIMESTAMP '2025-06-30 00:00:00'"

_ALNUM_RUNS = r"'[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'"


def capitalize_sql(x: str) -> str:
    """Capitalise every letter/digit run of ``x`` (no trim, no blank test)."""
    return f"array_to_string(list_transform(regexp_extract_all({x}, {_ALNUM_RUNS}), lambda r: upper(r[1]) || lower(r[2:])), '')"


def title_sql(x: str) -> str:
    """Trim U+0020 spaces, blank to NULL, capitalise every word."""
    return capitalize_sql(f"nullif(trim({x}, ' '), '')")


def iso_date_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND NOT starts_with({x}, '0000') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"
    )


def clean_date_sql(x: str) -> str:
    d = iso_date_sql(x)
    return f"CASE WHEN {d} <= {AS_OF} THEN {d} END"


def _strip_ws(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def number_sql(x: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({x}, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') "
        f"THEN TRY_CAST({_strip_ws(x)} AS DOUBLE) END"
    )


def customer_id_sql(x: str) -> str:
    return rf"CASE WHEN regexp_full_match({x}, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST({_strip_ws(x)} AS INTEGER) END"


def age_sql(x: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({x}, '[0-9]+(\.[0-9]+)?') AND TRY_CAST({x} AS DOUBLE) BETWEEN 0 AND 120 "
        f"THEN CAST(round_even(TRY_CAST({x} AS DOUBLE), 0) AS INTEGER) END"
    )


def amount_sql(t: str, is_num: str) -> str:
    ok = rf"(regexp_full_match({t}, '[0-9]+(\.[0-9]+)?') OR ({is_num} AND TRY_CAST({t} AS DOUBLE) >= 0))"
    return f"COALESCE(CASE WHEN {ok} THEN TRY_CAST({t} AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2)))"


def is_array_sql(x: str) -> str:
    return f"COALESCE(json_valid({x}) AND json_type({x}) = 'ARRAY', false)"


def rounded_ratio_sql(n: str, d: str, scale: int, out_type: str) -> str:
    """Exact ``n / d`` rounded half away from zero (non-negative integer inputs)."""
    f = 10**scale
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    q = f"((2 * CAST({n} AS HUGEINT) * {f} + {d}) // (2 * CAST({d} AS HUGEINT)))"
    return f"CASE WHEN {d} > 0 THEN CAST(CAST({q} AS DECIMAL(38,0)) * {unit} AS {out_type}) END"


def _map(col: str, table: str, alias: str, title_expr: str) -> str:
    return f"LEFT JOIN {table} {alias} ON {alias}.dirty_value = {title_expr}"


_T = {
    "country": title_sql("r.country"),
    "city": title_sql("r.city"),
    "operator": title_sql("r.operator"),
    "plan_type": title_sql("translate(r.plan_type, '-_', '')"),
    "device_brand": title_sql("r.device_brand"),
    "status": title_sql("r.status"),
}

# Every bronze row (repeats kept) with its categories standardised; row_id keeps rows apart.
STANDARDIZED_CTE = f"""
standardized AS (
  SELECT r.*, row_number() OVER () AS row_id,
    {_T['country']} AS raw_country, {_T['city']} AS raw_city, {_T['operator']} AS raw_operator,
    {_T['plan_type']} AS raw_plan_type, {_T['device_brand']} AS raw_device_brand, {_T['status']} AS raw_status,
    {capitalize_sql(f"COALESCE(mc.clean_value, {_T['country']})")} AS mapped_country,
    {capitalize_sql(f"COALESCE(mci.clean_value, {_T['city']})")} AS cleaned_city,
    {capitalize_sql(f"COALESCE(mo.clean_value, {_T['operator']})")} AS cleaned_operator,
    {capitalize_sql(f"COALESCE(mp.clean_value, {_T['plan_type']})")} AS cleaned_plan_type,
    {capitalize_sql(f"COALESCE(mb.clean_value, {_T['device_brand']})")} AS cleaned_device_brand,
    {capitalize_sql(f"COALESCE(ms.clean_value, {_T['status']})")} AS cleaned_status
  FROM raw_customers r
  {_map('country', 'country_mapping', 'mc', _T['country'])}
  {_map('city', 'city_mapping', 'mci', _T['city'])}
  {_map('operator', 'operator_mapping', 'mo', _T['operator'])}
  {_map('plan_type', 'plan_type_mapping', 'mp', _T['plan_type'])}
  {_map('device_brand', 'device_brand_mapping', 'mb', _T['device_brand'])}
  {_map('status', 'status_mapping', 'ms', _T['status'])}
),
corrected AS (
  SELECT s.*, COALESCE(cc.correct_country, s.mapped_country) AS cleaned_country
  FROM standardized s LEFT JOIN city_country_mapping cc ON cc.city = s.cleaned_city
)"""

SILVER_CTE = f"""
silver AS (
  SELECT
    record_uuid AS cleaned_record_uuid,
    {customer_id_sql('customer_id')} AS cleaned_customer_id,
    cleaned_country, cleaned_city, cleaned_operator, cleaned_plan_type, cleaned_status,
    {age_sql('age')} AS cleaned_age,
    COALESCE({number_sql('credit_score')}, 0.0) AS cleaned_credit_score,
    cleaned_device_brand,
    {clean_date_sql('registration_date')} AS cleaned_registration_date,
    contracted_services, payment_history,
    COALESCE({number_sql('monthly_data_gb')}, 0.0) AS cleaned_monthly_data_gb,
    COALESCE({number_sql('monthly_bill_usd')}, 0.0) AS cleaned_monthly_bill_usd,
    {capitalize_sql(r"regexp_replace(nullif(trim(device_model, ' '), ''), '[^A-Za-z0-9 ]', '', 'g')")} AS cleaned_device_model,
    {clean_date_sql('last_payment_date')} AS cleaned_last_payment_date,
    COALESCE({number_sql('credit_limit')}, 0.0) AS cleaned_credit_limit,
    COALESCE({number_sql('data_usage_current_month')}, 0.0) AS cleaned_data_usage_current_month,
    {number_sql('latitude')} AS cleaned_latitude,
    {number_sql('longitude')} AS cleaned_longitude,
    {RUN_TS} AS ingestion_timestamp,
    'bronze.raw_customers' AS data_origin,
    row_id
  FROM corrected
  WHERE record_uuid IS NOT NULL AND record_uuid <> '' AND NOT starts_with(record_uuid, 'invalid-uuid')
)"""

PAYMENT_ELEMENTS_CTE = f"""
payment_elements AS (
  SELECT cleaned_record_uuid, row_id, CAST(i - 1 AS INTEGER) AS element_index, e,
    json_extract_string(e, '$.date') AS date_text,
    json_extract_string(e, '$.status') AS status_text,
    json_extract_string(e, '$.amount') AS amount_text,
    COALESCE(json_type(e, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) AS amount_is_number
  FROM (
    SELECT cleaned_record_uuid, row_id, unnest(json_extract(payment_history, '$[*]')) AS e,
      unnest(generate_series(1, CAST(json_array_length(payment_history) AS BIGINT))) AS i
    FROM silver WHERE {is_array_sql('payment_history')} AND json_array_length(payment_history) > 0
  )
),
payments AS (
  SELECT cleaned_record_uuid, {clean_date_sql('date_text')} AS payment_date, {title_sql('status_text')} AS payment_status,
    {amount_sql('amount_text', 'amount_is_number')} AS payment_amount
  FROM payment_elements
)"""

SERVICES_CTE = f"""
service_elements AS (
  SELECT cleaned_record_uuid, row_id, element_index,
    {title_sql("replace(replace(json_extract_string(e, '$'), '\"', ''), '\\', '')")} AS service
  FROM (
    SELECT cleaned_record_uuid, row_id, unnest(json_extract(contracted_services, '$[*]')) AS e,
      CAST(unnest(generate_series(1, CAST(json_array_length(contracted_services) AS BIGINT))) - 1 AS INTEGER) AS element_index
    FROM silver WHERE {is_array_sql('contracted_services')} AND json_array_length(contracted_services) > 0
  )
),
row_services AS (
  SELECT cleaned_record_uuid, row_id, string_agg(service, ', ' ORDER BY element_index) AS services_list
  FROM service_elements WHERE service IS NOT NULL GROUP BY cleaned_record_uuid, row_id
),
services AS (
  SELECT cleaned_record_uuid, string_agg(services_list, ', ' ORDER BY services_list) AS services_list
  FROM row_services GROUP BY cleaned_record_uuid
)"""

SILVER_COLUMNS_SQL = (
    "s.cleaned_record_uuid, s.cleaned_customer_id, s.cleaned_country, s.cleaned_city, s.cleaned_operator, "
    "s.cleaned_plan_type, s.cleaned_status, s.cleaned_age, s.cleaned_credit_score, s.cleaned_device_brand, "
    "s.cleaned_registration_date, s.contracted_services, s.payment_history, s.cleaned_monthly_data_gb, "
    "s.cleaned_monthly_bill_usd, s.cleaned_device_model, s.cleaned_last_payment_date, s.cleaned_credit_limit, "
    "s.cleaned_data_usage_current_month, s.cleaned_latitude, s.cleaned_longitude, s.ingestion_timestamp, s.data_origin"
)

FULL_CTE = f"""
full_rows AS (
  SELECT {SILVER_COLUMNS_SQL}, p.payment_date, p.payment_status, p.payment_amount, sv.services_list
  FROM silver s LEFT JOIN payments p ON p.cleaned_record_uuid = s.cleaned_record_uuid
  LEFT JOIN services sv ON sv.cleaned_record_uuid = s.cleaned_record_uuid
)"""

GOLD_CTES = """
customer_summary AS (
  SELECT cleaned_record_uuid, cleaned_customer_id, cleaned_country, cleaned_city, cleaned_operator, cleaned_plan_type,
    cleaned_status, cleaned_age, cleaned_credit_score, cleaned_device_brand, cleaned_registration_date
  FROM full_rows
),
services_summary AS (
  SELECT cleaned_record_uuid, cleaned_customer_id, services_list FROM full_rows WHERE services_list IS NOT NULL
),
revenue_summary AS (
  SELECT cleaned_record_uuid, cleaned_customer_id, cleaned_plan_type, cleaned_operator, cleaned_country,
    CAST(COALESCE(SUM(COALESCE(payment_amount, 0)), 0) AS DECIMAL(28,2)) AS total_revenue,
    CAST(COUNT(*) FILTER (WHERE payment_amount > 0) AS BIGINT) AS payments_count,
    CAST(CASE WHEN cleaned_customer_id IS NULL THEN 0 ELSE COALESCE(SUM(COALESCE(payment_amount, 0)), 0) END AS DECIMAL(28,2)) AS arpu
  FROM full_rows GROUP BY cleaned_record_uuid, cleaned_customer_id, cleaned_plan_type, cleaned_operator, cleaned_country
),
payment_behavior AS (
  SELECT cleaned_record_uuid,
    CAST(COUNT(*) FILTER (WHERE lower(payment_status) = 'pending') AS BIGINT) AS pending_payments,
    CAST(COUNT(*) FILTER (WHERE lower(payment_status) IN ('late', 'failed')) AS BIGINT) AS problem_payments,
    CAST(SUM(payment_amount) AS DECIMAL(28,2)) AS total_paid
  FROM payments GROUP BY cleaned_record_uuid
),
acquisition_trends AS (
  SELECT strftime(cleaned_registration_date, '%Y-%m') AS registration_month, cleaned_operator,
    CAST(COUNT(DISTINCT cleaned_record_uuid) AS BIGINT) AS new_customers
  FROM full_rows WHERE cleaned_registration_date IS NOT NULL GROUP BY ALL
),
customer_distribution_location AS (
  SELECT cleaned_country, cleaned_city, CAST(COUNT(DISTINCT cleaned_record_uuid) AS BIGINT) AS customer_count
  FROM full_rows GROUP BY ALL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_GOLD_PREFIX = _with(STANDARDIZED_CTE, SILVER_CTE, PAYMENT_ELEMENTS_CTE, SERVICES_CTE, FULL_CTE, GOLD_CTES)

SILVER_CLEANED_CUSTOMERS = _with(STANDARDIZED_CTE, SILVER_CTE) + f"\nSELECT {SILVER_COLUMNS_SQL} FROM silver s"

SILVER_EXPLODED_PAYMENT_HISTORY = (
    _with(STANDARDIZED_CTE, SILVER_CTE, PAYMENT_ELEMENTS_CTE) + "\nSELECT * FROM payments"
)

SILVER_SERVICES_LIST = _with(STANDARDIZED_CTE, SILVER_CTE, SERVICES_CTE) + "\nSELECT * FROM services"

SILVER_CUSTOMERS_FULL = _with(STANDARDIZED_CTE, SILVER_CTE, PAYMENT_ELEMENTS_CTE, SERVICES_CTE, FULL_CTE) + (
    "\nSELECT * FROM full_rows"
)

GOLD_CUSTOMER_SUMMARY = _GOLD_PREFIX + "\nSELECT * FROM customer_summary"
GOLD_SERVICES_SUMMARY = _GOLD_PREFIX + "\nSELECT * FROM services_summary"
GOLD_REVENUE_SUMMARY = _GOLD_PREFIX + "\nSELECT * FROM revenue_summary"
GOLD_PAYMENT_BEHAVIOR = _GOLD_PREFIX + "\nSELECT * FROM payment_behavior"
GOLD_ACQUISITION_TRENDS = _GOLD_PREFIX + "\nSELECT * FROM acquisition_trends ORDER BY registration_month"
GOLD_CUSTOMER_DISTRIBUTION_LOCATION = _GOLD_PREFIX + (
    "\nSELECT * FROM customer_distribution_location ORDER BY customer_count DESC"
)


def _distinct_customers(keys: str, source: str = "customer_summary", order: bool = True) -> str:
    tail = " ORDER BY customer_count DESC" if order else ""
    return (
        _GOLD_PREFIX
        + f"\nSELECT {keys}, CAST(COUNT(DISTINCT cleaned_customer_id) AS BIGINT) AS customer_count FROM {source} GROUP BY ALL{tail}"
    )


ARPU_BY_PLAN = _GOLD_PREFIX + f"""
SELECT cleaned_plan_type,
  CAST({rounded_ratio_sql('CAST(SUM(arpu) * 100 AS HUGEINT)', 'COUNT(*)', 0, 'DECIMAL(38,0)')} * 0.01 AS DECIMAL(28,2)) AS avg_arpu
FROM revenue_summary GROUP BY cleaned_plan_type"""

REVENUE_BY_COUNTRY = _GOLD_PREFIX + """
SELECT cleaned_country, CAST(SUM(total_revenue) AS DECIMAL(28,2)) AS total_revenue
FROM revenue_summary GROUP BY cleaned_country ORDER BY total_revenue DESC"""

_SEGMENT_JOIN = """
FROM revenue_summary r LEFT JOIN customer_summary c ON c.cleaned_record_uuid = r.cleaned_record_uuid"""

SEGMENT_REVENUE_BY_COUNTRY = _GOLD_PREFIX + f"""
SELECT c.cleaned_country AS country, CAST(SUM(r.total_revenue) AS DECIMAL(28,2)) AS total_revenue{_SEGMENT_JOIN}
GROUP BY 1 ORDER BY total_revenue DESC"""

SEGMENT_REVENUE_BY_OPERATOR = _GOLD_PREFIX + f"""
SELECT c.cleaned_operator AS operator, CAST(SUM(r.total_revenue) AS DECIMAL(28,2)) AS total_revenue{_SEGMENT_JOIN}
GROUP BY 1 ORDER BY total_revenue DESC"""

SEGMENT_REVENUE_BY_AGE_GROUP = _GOLD_PREFIX + f"""
SELECT CASE WHEN c.cleaned_age < 18 THEN 'Under 18' WHEN c.cleaned_age <= 30 THEN '18-30'
            WHEN c.cleaned_age <= 50 THEN '31-50' ELSE 'Over 50' END AS age_group,
  CAST(SUM(r.total_revenue) AS DECIMAL(28,2)) AS total_revenue{_SEGMENT_JOIN}
WHERE c.cleaned_age IS NOT NULL GROUP BY 1 ORDER BY total_revenue DESC"""

CUSTOMERS_BY_COUNTRY = _distinct_customers("cleaned_country")
CUSTOMERS_BY_OPERATOR = _distinct_customers("cleaned_operator", order=False)
DEVICE_BRAND_POPULARITY = _distinct_customers("cleaned_device_brand")
DEVICE_BRAND_BY_COUNTRY_OPERATOR = _distinct_customers("cleaned_country, cleaned_operator, cleaned_device_brand")
DEVICE_BRAND_BY_PLAN = _distinct_customers("cleaned_plan_type, cleaned_device_brand")

CUSTOMERS_BY_CREDIT_SEGMENT = _GOLD_PREFIX + """
SELECT CASE WHEN cleaned_credit_score < 300 THEN 'Low' WHEN cleaned_credit_score <= 600 THEN 'Medium' ELSE 'High' END
  AS credit_score_segment, CAST(COUNT(DISTINCT cleaned_customer_id) AS BIGINT) AS customer_count
FROM customer_summary GROUP BY 1"""


def _avg_age(keys: str) -> str:
    return _GOLD_PREFIX + f"""
SELECT {keys}, {rounded_ratio_sql('SUM(cleaned_age)', 'COUNT(cleaned_age)', 1, 'DECIMAL(10,1)')} AS avg_age
FROM customer_summary GROUP BY ALL"""


AVG_AGE_BY_PLAN = _avg_age("cleaned_plan_type")
AVG_AGE_BY_COUNTRY_OPERATOR = _avg_age("cleaned_country, cleaned_operator")

SERVICE_POPULARITY = _GOLD_PREFIX + """
SELECT service, CAST(COUNT(DISTINCT cleaned_customer_id) AS BIGINT) AS customer_count
FROM (SELECT cleaned_customer_id, trim(unnest(string_split(services_list, ',')), ' ') AS service FROM services_summary)
GROUP BY service ORDER BY customer_count DESC"""

TOP_SERVICE_COMBINATIONS = _GOLD_PREFIX + """
SELECT services_list, CAST(COUNT(DISTINCT cleaned_customer_id) AS BIGINT) AS customer_count
FROM services_summary GROUP BY services_list ORDER BY customer_count DESC, services_list LIMIT 5"""

PCT_WITH_PAYMENT_ISSUES = _GOLD_PREFIX + f"""
SELECT {rounded_ratio_sql('100 * COUNT(DISTINCT cleaned_record_uuid) FILTER (WHERE problem_payments > 0)', 'COUNT(DISTINCT cleaned_record_uuid)', 2, 'DECIMAL(5,2)')}
  AS pct_with_payment_issues
FROM payment_behavior"""

CUSTOMERS_WITH_PENDING_PAYMENTS = _GOLD_PREFIX + """
SELECT CAST(COUNT(*) FILTER (WHERE pending_payments > 0) AS BIGINT) AS customers_with_pending_payments FROM payment_behavior"""

CREDIT_SCORE_VS_PROBLEM_PAYMENTS = _GOLD_PREFIX + f"""
SELECT c.cleaned_credit_score, {rounded_ratio_sql('SUM(p.problem_payments)', 'COUNT(*)', 2, 'DECIMAL(20,2)')} AS avg_problem_payments
FROM payment_behavior p LEFT JOIN customer_summary c ON c.cleaned_record_uuid = p.cleaned_record_uuid
GROUP BY 1 ORDER BY 1 ASC NULLS LAST LIMIT 10"""

NEW_CUSTOMERS_BY_MONTH = _GOLD_PREFIX + """
SELECT registration_month, CAST(SUM(new_customers) AS BIGINT) AS total_new_customers
FROM acquisition_trends GROUP BY 1 ORDER BY 1 LIMIT 10"""

NEW_CUSTOMERS_BY_MONTH_OPERATOR = _GOLD_PREFIX + """
SELECT registration_month, cleaned_operator, CAST(SUM(new_customers) AS BIGINT) AS total_new_customers
FROM acquisition_trends GROUP BY 1, 2 ORDER BY 1, 2 ASC NULLS LAST LIMIT 10"""

CUSTOMER_STATUS_SHARE = _GOLD_PREFIX + f"""
SELECT cleaned_status, {rounded_ratio_sql('100 * n', 'SUM(n) OVER ()', 2, 'DECIMAL(5,2)')} AS pct_customers
FROM (SELECT cleaned_status, COUNT(DISTINCT cleaned_record_uuid) AS n FROM customer_summary
      WHERE cleaned_status IN ('Active', 'Suspended', 'Inactive') GROUP BY 1)"""

TOP_SERVICE_COMBINATIONS_BY_REVENUE = _GOLD_PREFIX + """
SELECT s.services_list, CAST(SUM(r.total_revenue) AS DECIMAL(28,2)) AS total_revenue
FROM services_summary s JOIN revenue_summary r ON r.cleaned_record_uuid = s.cleaned_record_uuid
GROUP BY 1 ORDER BY total_revenue DESC, services_list LIMIT 10"""

MEAN_MEDIAN_REVENUE = _GOLD_PREFIX + f"""
SELECT cleaned_plan_type, cleaned_operator,
  CAST({rounded_ratio_sql('SUM(c)', 'COUNT(*)', 0, 'DECIMAL(38,0)')} / 100 AS DECIMAL(28,2)) AS mean_revenue,
  CAST({rounded_ratio_sql('CAST(2 * quantile_cont(c, 0.5) AS HUGEINT)', '2', 0, 'DECIMAL(38,0)')} / 100 AS DECIMAL(28,2)) AS median_revenue
FROM (SELECT cleaned_plan_type, cleaned_operator, CAST(total_revenue * 100 AS BIGINT) AS c FROM revenue_summary)
GROUP BY ALL"""


# ---------------------------------------------------------------------------------------------
# Cleaning rules, one view each, over every bronze row (or every row with a usable key).

_KEYED_WHERE = "record_uuid IS NOT NULL AND record_uuid <> '' AND NOT starts_with(record_uuid, 'invalid-uuid')"

CLEAN_TITLE_TEXT = f"""
SELECT record_uuid, {title_sql('first_name')} AS cleaned_first_name, {title_sql('last_name')} AS cleaned_last_name,
  {title_sql('country')} AS raw_country, {title_sql('city')} AS raw_city, {title_sql('operator')} AS raw_operator,
  {title_sql('device_brand')} AS raw_device_brand, {title_sql('status')} AS raw_status
FROM raw_customers"""

CLEAN_CONTACT_FIELDS = """
SELECT record_uuid, nullif(trim(email, ' '), '') AS cleaned_email, phone_number AS cleaned_phone_number FROM raw_customers"""

CLEAN_AGE = f"SELECT record_uuid, age, {age_sql('age')} AS cleaned_age FROM raw_customers"

_PLAN_TITLE = title_sql("translate(plan_type, '-_', '')")
CLEAN_PLAN_TYPE = f"SELECT record_uuid, plan_type, {_PLAN_TITLE} AS raw_plan_type FROM raw_customers"

CLEAN_DEVICE_MODEL = f"""
SELECT record_uuid,
  {capitalize_sql(r"regexp_replace(nullif(trim(device_model, ' '), ''), '[^A-Za-z0-9 ]', '', 'g')")} AS cleaned_device_model
FROM raw_customers"""

CLEAN_NUMERIC_DEFAULT = f"""
SELECT record_uuid,
  COALESCE({number_sql('monthly_data_gb')}, 0.0) AS cleaned_monthly_data_gb,
  COALESCE({number_sql('monthly_bill_usd')}, 0.0) AS cleaned_monthly_bill_usd,
  COALESCE({number_sql('credit_limit')}, 0.0) AS cleaned_credit_limit,
  COALESCE({number_sql('data_usage_current_month')}, 0.0) AS cleaned_data_usage_current_month,
  COALESCE({number_sql('credit_score')}, 0.0) AS cleaned_credit_score
FROM raw_customers"""

CLEAN_COORDINATES = f"""
SELECT record_uuid, {number_sql('latitude')} AS cleaned_latitude, {number_sql('longitude')} AS cleaned_longitude FROM raw_customers"""

CLEAN_CUSTOMER_ID = f"SELECT record_uuid, customer_id, {customer_id_sql('customer_id')} AS cleaned_customer_id FROM raw_customers"

CLEAN_DATE = f"""
SELECT record_uuid, {clean_date_sql('registration_date')} AS cleaned_registration_date,
  {clean_date_sql('last_payment_date')} AS cleaned_last_payment_date
FROM raw_customers"""

CLEAN_RECORD_KEY = f"SELECT record_uuid AS cleaned_record_uuid FROM raw_customers WHERE {_KEYED_WHERE}"

ADD_AUDIT_COLUMNS = f"""
SELECT record_uuid AS cleaned_record_uuid, {RUN_TS} AS ingestion_timestamp, 'bronze.raw_customers' AS data_origin
FROM raw_customers WHERE {_KEYED_WHERE}"""

MAP_DIRTY_VALUES = _with(STANDARDIZED_CTE) + """
SELECT record_uuid, mapped_country, cleaned_city, cleaned_operator, cleaned_plan_type, cleaned_device_brand, cleaned_status
FROM standardized"""

CORRECT_COUNTRY_FROM_CITY = _with(STANDARDIZED_CTE) + "\nSELECT record_uuid, cleaned_city, cleaned_country FROM corrected"

JSON_ARRAY_FILTER = f"""
SELECT record_uuid AS cleaned_record_uuid, {is_array_sql('payment_history')} AS payment_history_is_array,
  {is_array_sql('contracted_services')} AS contracted_services_is_array
FROM raw_customers WHERE {_KEYED_WHERE}"""

_KEYED_SILVER = f"""
silver AS (SELECT record_uuid AS cleaned_record_uuid, payment_history, contracted_services, row_number() OVER () AS row_id
           FROM raw_customers WHERE {_KEYED_WHERE})"""

# Numbers are compared by value: trailing fraction zeros are dropped, as the variant reader does.
_AMOUNT_BY_VALUE = (
    r"CASE WHEN amount_is_number AND contains(amount_text, '.') "
    r"THEN regexp_replace(regexp_replace(amount_text, '0+$', ''), '\.$', '') ELSE amount_text END"
)

JSON_EXPLODE_OBJECTS = _with(_KEYED_SILVER, PAYMENT_ELEMENTS_CTE) + f"""
SELECT cleaned_record_uuid, element_index, date_text, status_text, {_AMOUNT_BY_VALUE} AS amount_text FROM payment_elements"""

CLEAN_PAYMENT_AMOUNT = _with(_KEYED_SILVER, PAYMENT_ELEMENTS_CTE) + f"""
SELECT cleaned_record_uuid, element_index, {amount_sql('amount_text', 'amount_is_number')} AS payment_amount FROM payment_elements"""

JSON_EXPLODE_TEXT = _with(_KEYED_SILVER, SERVICES_CTE) + """
SELECT cleaned_record_uuid, element_index, service FROM service_elements WHERE service IS NOT NULL"""

# ---------------------------------------------------------------------------------------------
# Profiling statements.

PROFILE_ROW_COUNT = _with(STANDARDIZED_CTE, SILVER_CTE) + """
SELECT 'raw_customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS total_rows FROM raw_customers
UNION ALL SELECT 'silver_cleaned_customers', CAST(COUNT(*) AS BIGINT) FROM silver"""

PROFILE_KEY_COMPLETENESS = _with(STANDARDIZED_CTE, SILVER_CTE) + """
SELECT 'raw_customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS total_rows,
  CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS unique_customer_ids, CAST(COUNT(customer_id) AS BIGINT) AS non_null_customer_ids,
  CAST(COUNT(DISTINCT record_uuid) AS BIGINT) AS unique_record_uuids, CAST(COUNT(record_uuid) AS BIGINT) AS non_null_record_uuids
FROM raw_customers
UNION ALL
SELECT 'silver_cleaned_customers', CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT cleaned_customer_id) AS BIGINT),
  CAST(COUNT(cleaned_customer_id) AS BIGINT), CAST(COUNT(DISTINCT cleaned_record_uuid) AS BIGINT),
  CAST(COUNT(cleaned_record_uuid) AS BIGINT)
FROM silver"""

PROFILE_DUPLICATE_KEYS = """
SELECT 'record_uuid' AS key_column, record_uuid AS key_value, CAST(COUNT(*) AS BIGINT) AS count
FROM raw_customers GROUP BY record_uuid HAVING COUNT(*) > 1
UNION ALL
SELECT 'customer_id', customer_id, CAST(COUNT(*) AS BIGINT) FROM raw_customers GROUP BY customer_id HAVING COUNT(*) > 1"""

PROFILE_NORMALIZED_FREQUENCIES = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {capitalize_sql(f'trim({c}, chr(32))')} AS value, CAST(COUNT(*) AS BIGINT) AS count "
    f"FROM raw_customers GROUP BY 2"
    for c in ("operator", "country", "city", "plan_type", "status")
)

PROFILE_VALUE_FREQUENCIES = _with(STANDARDIZED_CTE, SILVER_CTE) + "\n" + "\nUNION ALL\n".join(
    [
        "SELECT 'raw_customers' AS table_name, 'device_brand' AS column_name, device_brand AS value, "
        "CAST(COUNT(*) AS BIGINT) AS count FROM raw_customers GROUP BY device_brand"
    ]
    + [
        f"SELECT 'silver_cleaned_customers', '{c}', {c}, CAST(COUNT(*) AS BIGINT) FROM silver GROUP BY {c}"
        for c in (
            "cleaned_operator",
            "cleaned_country",
            "cleaned_city",
            "cleaned_plan_type",
            "cleaned_device_brand",
            "cleaned_status",
        )
    ]
)

PROFILE_CITY_COUNTRY_CONFLICTS = _with(STANDARDIZED_CTE, SILVER_CTE) + """,
pairs AS (
  SELECT 'raw_customers' AS table_name, lower(trim(city, ' ')) AS city_lc, lower(trim(country, ' ')) AS country_lc
  FROM raw_customers
  UNION ALL
  SELECT 'silver_cleaned_customers', lower(cleaned_city), lower(cleaned_country) FROM silver
),
counted AS (
  SELECT table_name, city_lc, country_lc, CAST(COUNT(*) AS BIGINT) AS count
  FROM pairs WHERE city_lc IS NOT NULL GROUP BY ALL
)
SELECT table_name, city_lc, country_lc, count FROM counted c
WHERE (SELECT COUNT(*) FROM counted d WHERE d.table_name = c.table_name AND d.city_lc = c.city_lc) >= 2
ORDER BY table_name, city_lc, count DESC"""

PROFILE_MALFORMED_DATES = """
SELECT record_uuid, registration_date FROM raw_customers
WHERE registration_date IS NULL OR trim(registration_date, ' ') = '' OR registration_date = '--'
   OR NOT (length(registration_date) = 10 AND substr(registration_date, 5, 1) = '-' AND substr(registration_date, 8, 1) = '-')"""

PROFILE_MISSING_DATES = _with(STANDARDIZED_CTE, SILVER_CTE) + """
SELECT cleaned_record_uuid, cleaned_registration_date FROM silver WHERE cleaned_registration_date IS NULL"""

PROFILE_FUTURE_DATES = f"""
SELECT record_uuid, registration_date FROM raw_customers WHERE {iso_date_sql('registration_date')} > {AS_OF}"""

PROFILE_NON_INTEGER_AGES = """
SELECT record_uuid, age FROM raw_customers WHERE age IS NOT NULL AND NOT regexp_full_match(age, '[0-9]+')"""

PROFILE_ARRAY_LIKE_TEXT = """
SELECT record_uuid, payment_history, contracted_services FROM raw_customers
WHERE starts_with(payment_history, '[') OR starts_with(contracted_services, '[')"""

# ---------------------------------------------------------------------------------------------
# Data-quality checks.

_RAW_COLUMN_NAMES = (
    "record_uuid customer_id first_name last_name email phone_number age country city operator plan_type "
    "device_brand device_model status monthly_data_gb monthly_bill_usd registration_date last_payment_date "
    "credit_limit data_usage_current_month latitude longitude credit_score contracted_services payment_history"
).split()

CHECK_NOT_NULL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM raw_customers"
    for c in _RAW_COLUMN_NAMES
)

CHECK_UNIQUE = _with(STANDARDIZED_CTE, SILVER_CTE) + "\n" + "\nUNION ALL\n".join(
    [
        "SELECT 'silver_cleaned_customers' AS table_name, 'cleaned_record_uuid' AS column_name, cleaned_record_uuid AS value, "
        "CAST(COUNT(*) AS BIGINT) AS count FROM silver WHERE cleaned_record_uuid IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1"
    ]
    + [
        f"SELECT '{t}', '{k}', {k}, CAST(COUNT(*) AS BIGINT) FROM {t} WHERE {k} IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1"
        for t, k in (
            ("country_mapping", "dirty_value"),
            ("city_mapping", "dirty_value"),
            ("operator_mapping", "dirty_value"),
            ("plan_type_mapping", "dirty_value"),
            ("device_brand_mapping", "dirty_value"),
            ("status_mapping", "dirty_value"),
            ("city_country_mapping", "city"),
        )
    ]
)


def _key_check(table: str, source: str, column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name,
  CAST(COUNT(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS null_keys,
  CAST((SELECT COUNT(*) FROM (SELECT {column} FROM {source} WHERE {column} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS BIGINT)
    AS duplicate_keys,
  COUNT(*) FILTER (WHERE {column} IS NULL) = 0
    AND (SELECT COUNT(*) FROM (SELECT {column} FROM {source} WHERE {column} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) = 0
    AS passed
FROM {source}"""


CHECK_PRIMARY_KEY = _with(STANDARDIZED_CTE, SILVER_CTE) + _key_check("raw_customers", "raw_customers", "record_uuid") + (
    "\nUNION ALL" + _key_check("silver_cleaned_customers", "silver", "cleaned_record_uuid")
)

_SUITE = (
    ("silver_cleaned_customers", "silver", "cleaned_record_uuid"),
    ("silver_exploded_payment_history", "payments", "cleaned_record_uuid"),
    ("silver_exploded_payment_history", "payments", "payment_date"),
    ("silver_exploded_payment_history", "payments", "payment_amount"),
    ("silver_services_list", "services", "cleaned_record_uuid"),
    ("silver_services_list", "services", "services_list"),
    ("gold_customer_summary", "customer_summary", "cleaned_record_uuid"),
    ("gold_services_summary", "services_summary", "cleaned_record_uuid"),
    ("gold_revenue_summary", "revenue_summary", "cleaned_record_uuid"),
    ("gold_revenue_summary", "revenue_summary", "total_revenue"),
    ("gold_payment_behavior", "payment_behavior", "cleaned_record_uuid"),
    ("gold_acquisition_trends", "acquisition_trends", "cleaned_operator"),
    ("gold_acquisition_trends", "acquisition_trends", "new_customers"),
    ("gold_acquisition_trends", "acquisition_trends", "registration_month"),
    ("gold_customer_distribution_location", "customer_distribution_location", "cleaned_country"),
    ("gold_customer_distribution_location", "customer_distribution_location", "cleaned_city"),
    ("gold_customer_distribution_location", "customer_distribution_location", "customer_count"),
)

CHECK_SUITE_REPORT = _GOLD_PREFIX + "\n" + "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
        f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures, COUNT(*) FILTER (WHERE {c} IS NULL) = 0 AS passed "
        f"FROM {cte}"
        for t, cte, c in _SUITE
    ]
    + [
        "SELECT 'silver_cleaned_customers', 'cleaned_record_uuid', 'unique', CAST(COUNT(*) AS BIGINT), COUNT(*) = 0 "
        "FROM (SELECT cleaned_record_uuid FROM silver WHERE cleaned_record_uuid IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)"
    ]
)


# ---------------------------------------------------------------------------------------------
# De-duplication, the customer 360 view and record-grain reports.

_SILVER_23 = SILVER_COLUMNS_SQL.replace("s.", "")

VERSIONS_CTES = f"""
versions AS (
  SELECT {_SILVER_23}, CAST(COUNT(*) AS BIGINT) AS copies FROM silver GROUP BY ALL
),
outcomes AS (
  SELECT cleaned_record_uuid, CAST(SUM(copies) AS BIGINT) AS copies, CAST(COUNT(*) AS BIGINT) AS versions,
    CASE WHEN COUNT(*) = 1 THEN 'kept' ELSE 'quarantined' END AS outcome
  FROM versions GROUP BY cleaned_record_uuid
),
kept AS (
  SELECT v.*, row_number() OVER () AS vid FROM versions v
  JOIN outcomes o ON o.cleaned_record_uuid = v.cleaned_record_uuid AND o.outcome = 'kept'
),
kept_elements AS (
  SELECT vid, unnest(json_extract(payment_history, '$[*]')) AS e
  FROM kept WHERE {is_array_sql('payment_history')} AND json_array_length(payment_history) > 0
),
kept_payments AS (
  SELECT vid, CAST(COUNT(*) AS BIGINT) AS payments,
    CAST(COUNT(*) FILTER (WHERE lower({title_sql("json_extract_string(e, '$.status')")}) = 'pending') AS BIGINT) AS pending_payments,
    CAST(COUNT(*) FILTER (WHERE lower({title_sql("json_extract_string(e, '$.status')")}) IN ('late', 'failed')) AS BIGINT)
      AS problem_payments,
    CAST(SUM({amount_sql("json_extract_string(e, '$.amount')",
                         "COALESCE(json_type(e, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false)")})
         AS DECIMAL(28,2)) AS total_paid,
    MAX({clean_date_sql("json_extract_string(e, '$.date')")}) AS last_payment
  FROM kept_elements GROUP BY vid
),
kept_service_elements AS (
  SELECT vid, {title_sql("replace(replace(json_extract_string(e, '$'), '\"', ''), '\\', '')")} AS service, i
  FROM (
    SELECT vid, unnest(json_extract(contracted_services, '$[*]')) AS e,
      unnest(generate_series(1, CAST(json_array_length(contracted_services) AS BIGINT))) AS i
    FROM kept WHERE {is_array_sql('contracted_services')} AND json_array_length(contracted_services) > 0
  )
),
kept_services AS (
  SELECT vid, string_agg(service, ', ' ORDER BY i) AS services_list FROM kept_service_elements
  WHERE service IS NOT NULL GROUP BY vid
),
customer_360 AS (
  SELECT k.cleaned_record_uuid, k.cleaned_customer_id, k.cleaned_country, k.cleaned_city, k.cleaned_operator,
    k.cleaned_plan_type, k.cleaned_status, k.cleaned_age, k.cleaned_credit_score, k.cleaned_device_brand,
    k.cleaned_registration_date, k.cleaned_monthly_data_gb, k.cleaned_monthly_bill_usd,
    k.cleaned_data_usage_current_month, k.cleaned_credit_limit, s.services_list,
    COALESCE(p.payments, 0) AS payments, COALESCE(p.pending_payments, 0) AS pending_payments,
    COALESCE(p.problem_payments, 0) AS problem_payments,
    COALESCE(p.total_paid, CAST(0 AS DECIMAL(28,2))) AS total_paid, p.last_payment
  FROM kept k LEFT JOIN kept_payments p ON p.vid = k.vid LEFT JOIN kept_services s ON s.vid = k.vid
)"""

_RECORDS_PREFIX = _with(STANDARDIZED_CTE, SILVER_CTE, VERSIONS_CTES)

DEDUPE_QUARANTINE_RECORDS = _RECORDS_PREFIX + "\nSELECT * FROM outcomes"

CUSTOMER_360 = _RECORDS_PREFIX + "\nSELECT * FROM customer_360"

_AGE_BAND = (
    "CASE WHEN cleaned_age < 18 THEN 'Under 18' WHEN cleaned_age <= 30 THEN '18-30' "
    "WHEN cleaned_age <= 50 THEN '31-50' ELSE 'Over 50' END"
)

SEGMENT_REVENUE_RECORD_GRAIN = _RECORDS_PREFIX + f"""
SELECT 'country' AS segment_type, cleaned_country AS segment_value, CAST(SUM(total_paid) AS DECIMAL(28,2)) AS total_revenue
FROM customer_360 GROUP BY 2
UNION ALL
SELECT 'operator', cleaned_operator, CAST(SUM(total_paid) AS DECIMAL(28,2)) FROM customer_360 GROUP BY 2
UNION ALL
SELECT 'age_group', {_AGE_BAND}, CAST(SUM(total_paid) AS DECIMAL(28,2)) FROM customer_360
WHERE cleaned_age IS NOT NULL GROUP BY 2"""

COHORT_PAYMENT_ISSUE_RATE = _RECORDS_PREFIX + f"""
SELECT registration_month, records, with_payments, with_issues,
  {rounded_ratio_sql('100 * with_issues', 'with_payments', 2, 'DECIMAL(5,2)')} AS issue_pct
FROM (
  SELECT strftime(cleaned_registration_date, '%Y-%m') AS registration_month, CAST(COUNT(*) AS BIGINT) AS records,
    CAST(COUNT(*) FILTER (WHERE payments > 0) AS BIGINT) AS with_payments,
    CAST(COUNT(*) FILTER (WHERE problem_payments > 0) AS BIGINT) AS with_issues
  FROM customer_360 WHERE cleaned_registration_date IS NOT NULL GROUP BY 1
)"""

OPERATOR_SHARE_BY_COUNTRY = _RECORDS_PREFIX + f"""
SELECT cleaned_country, cleaned_operator, records,
  {rounded_ratio_sql('100 * records', 'SUM(records) OVER (PARTITION BY cleaned_country)', 2, 'DECIMAL(5,2)')} AS share_pct
FROM (SELECT cleaned_country, cleaned_operator, CAST(COUNT(*) AS BIGINT) AS records FROM customer_360 GROUP BY ALL)"""

REVENUE_BY_PAYMENT_MONTH = _with(STANDARDIZED_CTE, SILVER_CTE, PAYMENT_ELEMENTS_CTE) + """
SELECT strftime(payment_date, '%Y-%m') AS payment_month, payment_status, CAST(COUNT(*) AS BIGINT) AS payments,
  CAST(SUM(payment_amount) AS DECIMAL(28,2)) AS amount
FROM payments WHERE payment_date IS NOT NULL GROUP BY ALL"""

# ---------------------------------------------------------------------------------------------
# Audits.

_KNOWN_CTE = f"""
known AS (
  SELECT 'country' AS column_name, dirty_value AS value FROM country_mapping
  UNION SELECT 'country', {title_sql('clean_value')} FROM country_mapping
  UNION SELECT 'country', {title_sql('correct_country')} FROM city_country_mapping
  UNION SELECT 'city', dirty_value FROM city_mapping
  UNION SELECT 'city', {title_sql('clean_value')} FROM city_mapping
  UNION SELECT 'city', {title_sql('city')} FROM city_country_mapping
  UNION SELECT 'operator', dirty_value FROM operator_mapping
  UNION SELECT 'operator', {title_sql('clean_value')} FROM operator_mapping
  UNION SELECT 'plan_type', dirty_value FROM plan_type_mapping
  UNION SELECT 'plan_type', {title_sql('clean_value')} FROM plan_type_mapping
  UNION SELECT 'device_brand', dirty_value FROM device_brand_mapping
  UNION SELECT 'device_brand', {title_sql('clean_value')} FROM device_brand_mapping
  UNION SELECT 'status', dirty_value FROM status_mapping
  UNION SELECT 'status', {title_sql('clean_value')} FROM status_mapping
)"""

UNMAPPED_CATEGORY_VALUES = _with(STANDARDIZED_CTE, _KNOWN_CTE) + f""",
titled AS (
  SELECT column_name, value FROM standardized
  UNPIVOT (value FOR column_name IN (raw_country AS 'country', raw_city AS 'city', raw_operator AS 'operator',
                                    raw_plan_type AS 'plan_type', raw_device_brand AS 'device_brand', raw_status AS 'status'))
  WHERE {_KEYED_WHERE}
)
SELECT column_name, value, CAST(COUNT(*) AS BIGINT) AS rows FROM titled t
WHERE value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.column_name = t.column_name AND k.value = t.value)
GROUP BY ALL"""

CITY_COUNTRY_CORRECTIONS = _with(STANDARDIZED_CTE) + f"""
SELECT record_uuid, cleaned_city, mapped_country, cleaned_country FROM corrected
WHERE {_KEYED_WHERE} AND cleaned_country IS DISTINCT FROM mapped_country"""

_SCORECARD = (
    ("customer_id", customer_id_sql("customer_id"), False),
    ("age", age_sql("age"), False),
    ("country", "cleaned_country", False),
    ("city", "cleaned_city", False),
    ("operator", "cleaned_operator", False),
    ("plan_type", "cleaned_plan_type", False),
    ("status", "cleaned_status", False),
    ("device_brand", "cleaned_device_brand", False),
    ("device_model", capitalize_sql(r"regexp_replace(nullif(trim(device_model, ' '), ''), '[^A-Za-z0-9 ]', '', 'g')"), False),
    ("credit_score", number_sql("credit_score"), True),
    ("monthly_data_gb", number_sql("monthly_data_gb"), True),
    ("monthly_bill_usd", number_sql("monthly_bill_usd"), True),
    ("credit_limit", number_sql("credit_limit"), True),
    ("data_usage_current_month", number_sql("data_usage_current_month"), True),
    ("latitude", number_sql("latitude"), False),
    ("longitude", number_sql("longitude"), False),
    ("registration_date", clean_date_sql("registration_date"), False),
    ("last_payment_date", clean_date_sql("last_payment_date"), False),
)

COLUMN_QUALITY_SCORECARD = _with(STANDARDIZED_CTE) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{src}' AS source_column, CAST(COUNT(*) AS BIGINT) AS rows, "
    f"CAST(COUNT(*) FILTER (WHERE {src} IS NULL OR trim({src}, ' ') = '') AS BIGINT) AS raw_missing, "
    f"CAST(COUNT(*) FILTER (WHERE NOT ({src} IS NULL OR trim({src}, ' ') = '') AND ({cleaned}) IS NULL) AS BIGINT) AS rejected "
    f"FROM corrected WHERE {_KEYED_WHERE}"
    for src, cleaned, _ in _SCORECARD
)

# ---------------------------------------------------------------------------------------------
# Refresh summaries: the row counts the refresh jobs report.

_SILVER_KEY_IS_PRIMARY = (
    "(SELECT COUNT(*) = COUNT(DISTINCT cleaned_record_uuid) AND COUNT(cleaned_record_uuid) = COUNT(*) FROM silver)"
)

SILVER_REFRESH = _GOLD_PREFIX + f"""
SELECT table_name, row_count FROM (
  SELECT 'silver_cleaned_customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM silver
  UNION ALL SELECT 'silver_exploded_payment_history', CAST(COUNT(*) AS BIGINT) FROM payments
  UNION ALL SELECT 'silver_services_list', CAST(COUNT(*) AS BIGINT) FROM services
  UNION ALL SELECT 'silver_customers_full', CAST(COUNT(*) AS BIGINT) FROM full_rows
) WHERE {_SILVER_KEY_IS_PRIMARY}"""

GOLD_REFRESH = _GOLD_PREFIX + "\n" + "\nUNION ALL\n".join(
    f"SELECT 'gold_{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}"
    for t in (
        "customer_summary",
        "services_summary",
        "revenue_summary",
        "payment_behavior",
        "acquisition_trends",
        "customer_distribution_location",
    )
)


# The tables of the first delivery, if its keys are unique; they stay when the second is refused.
SILVER_REFRESH_IN_TURN = SILVER_REFRESH.replace("raw_customers", "raw_customers_keyed")
