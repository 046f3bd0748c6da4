"""The warehouse queries written once more in plain SQL for DuckDB.

Each constant reads the raw tables registered as views under their own names
and states what the Spark job of the same name must return.  They exist so
that tests can compare the distributed jobs with a simple, independent
single-node formulation; nothing in the warehouse runs them.
"""

from __future__ import annotations

from larder.functions.phones import calling_codes
from larder.functions.text import MULTI_LETTER, SINGLE_LETTER


def _latest(table: str, keys: str) -> str:
    return (f"(SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {keys} ORDER BY uploaded_at DESC) = 1)")


def _tr(expr: str) -> str:
    out = expr
    for letter, plain in MULTI_LETTER.items():
        out = f"replace({out}, '{letter}', '{plain}')"
    source = "".join(SINGLE_LETTER.values())
    target = "".join(p * len(ls) for p, ls in SINGLE_LETTER.items())
    return f"translate({out}, '{source}', '{target}')"


def _amount(price: str) -> str:
    return (f"CAST(round(CAST({price} AS DECIMAL(14,4)) * CAST(quantity AS DECIMAL(12,0)) "
            f"* (1 - CAST(discount AS DECIMAL(5,4))), 2) AS DECIMAL(18,2))")


def _e164(phone: str, code: str) -> str:
    digits = f"regexp_replace({phone}, '[^0-9]', '', 'g')"
    national = f"regexp_replace({digits}, '^0+', '')"
    return (f"CASE WHEN {phone} IS NULL OR {code} IS NULL OR length({digits}) = 0 THEN NULL "
            f"WHEN starts_with({national}, {code}) THEN '+' || {national} "
            f"ELSE '+' || {code} || {national} END")


_CODES = ", ".join("('{}', '{}')".format(n.replace("'", "''"), c) for n, c in calling_codes().items())

# Current rows of every raw table, the staging models and the three marts.
PRELUDE = f"""
WITH
c_categories AS {_latest('categories', 'category_id')},
c_shippers AS {_latest('shippers', 'shipper_id')},
c_employees AS {_latest('employees', 'employee_id')},
c_customers AS {_latest('customers', 'customer_id')},
c_products AS {_latest('products', 'product_id')},
c_orders AS {_latest('order_headers', 'order_id')},
c_lines AS {_latest('order_details', 'order_id, product_id')},
codes(name, code) AS (VALUES {_CODES}),
stg_customers AS (
  SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_id_numeric,
         company_name AS company_name_local, {_tr('company_name')} AS company_name_clean,
         contact_name AS contact_name_local, {_tr('contact_name')} AS contact_name_clean,
         contact_title, address AS address_local, {_tr('address')} AS address_clean,
         city AS city_local, {_tr('city')} AS city_clean, region, postal_code, country, phone,
         {_e164('phone', 'k.code')} AS phone_e164, fax
  FROM c_customers c LEFT JOIN codes k ON k.name = lower(trim(c.country))
),
stg_orders AS (
  SELECT order_id, customer_id, employee_id, order_date, required_date, shipped_date, ship_via, freight,
         ship_name AS customer_company_name_local, {_tr('ship_name')} AS customer_company_name_cleaned,
         ship_address AS customer_address_local, {_tr('ship_address')} AS customer_address_clean,
         ship_city AS customer_city_local, {_tr('ship_city')} AS customer_city_clean,
         ship_region AS customer_region, ship_postal_code AS customer_postal_code,
         ship_country AS customer_country, shipped_date IS NOT NULL AS shipped_bool,
         CAST(date_diff('day', CAST(order_date AS DATE), CAST(shipped_date AS DATE)) AS INTEGER) AS processing_time,
         shipped_date > required_date AS delayed_bool
  FROM c_orders
),
f_base AS (
  SELECT l.order_id, l.product_id, c.category_name, o.customer_id, o.customer_company_name_cleaned,
         o.customer_country, o.order_date, l.unit_price AS unit_price_orderdetails,
         p.unit_price AS unit_price_products, l.quantity, l.discount
  FROM c_lines l
  LEFT JOIN stg_orders o ON l.order_id = o.order_id
  LEFT JOIN c_products p ON l.product_id = p.product_id
  LEFT JOIN c_categories c ON p.category_id = c.category_id
),
f_first AS (SELECT customer_id, min(order_date) AS date_of_first_order FROM f_base GROUP BY customer_id),
fct AS (
  SELECT b.order_id, b.product_id, b.category_name, b.customer_id, b.customer_company_name_cleaned,
         b.customer_country, b.order_date, f.date_of_first_order,
         CASE WHEN b.order_date = f.date_of_first_order THEN 'new customer'
              WHEN b.order_date > f.date_of_first_order THEN 'returning customer'
              ELSE 'Error! order date before first order date?!' END AS new_customer_bool,
         CAST(date_diff('day', CAST(f.date_of_first_order AS DATE), CAST(b.order_date AS DATE)) AS INTEGER)
           AS elapsed_time_since_first_purchase_for_customer,
         b.unit_price_orderdetails, b.unit_price_products, b.quantity, b.discount,
         {_amount('b.unit_price_orderdetails')} AS total_amount_od,
         {_amount('b.unit_price_products')} AS total_amount_p
  FROM f_base b LEFT JOIN f_first f ON b.customer_id IS NOT DISTINCT FROM f.customer_id
),
order_totals AS (
  SELECT customer_id, order_id, date_of_first_order,
         CAST(sum(total_amount_od) AS DECIMAL(28,2)) AS total_amount_od,
         CAST(sum(total_amount_p) AS DECIMAL(28,2)) AS total_amount_p, count(*) AS line_count
  FROM fct GROUP BY customer_id, order_id, date_of_first_order
),
cust_stats AS (
  SELECT customer_id, min(date_of_first_order) AS date_of_first_order,
         CAST(max(total_amount_od) AS DECIMAL(28,2)) AS max_amount_od,
         CAST(max(total_amount_p) AS DECIMAL(28,2)) AS max_amount_p,
         CAST(sum(total_amount_od) AS DECIMAL(28,2)) AS revenue_od,
         CAST(sum(total_amount_p) AS DECIMAL(28,2)) AS revenue_p
  FROM order_totals GROUP BY customer_id
),
top_od AS (SELECT customer_id FROM cust_stats WHERE customer_id IS NOT NULL AND revenue_od IS NOT NULL
           ORDER BY revenue_od DESC, customer_id LIMIT 10),
top_p AS (SELECT customer_id FROM cust_stats WHERE customer_id IS NOT NULL AND revenue_p IS NOT NULL
          ORDER BY revenue_p DESC, customer_id LIMIT 10),
order_counts AS (SELECT customer_id, count(*) AS n FROM c_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
dim_customer AS (
  SELECT c.customer_id, c.customer_id_numeric, c.company_name_clean, c.contact_name_clean, c.contact_title,
         c.address_clean, c.city_clean, c.region, c.postal_code, c.country, c.phone, c.fax,
         s.date_of_first_order, s.max_amount_od, s.max_amount_p,
         c.customer_id IN (SELECT customer_id FROM top_od) AS top_10_customer_by_revenue_od,
         c.customer_id IN (SELECT customer_id FROM top_p) AS top_10_customer_by_revenue_p,
         CAST(coalesce(n.n, 0) AS BIGINT) AS number_of_orders
  FROM stg_customers c LEFT JOIN cust_stats s ON c.customer_id = s.customer_id
  LEFT JOIN order_counts n ON c.customer_id = n.customer_id
),
cust_revenue AS (
  SELECT customer_id, CAST(sum(total_amount_od) AS DECIMAL(28,2)) AS total_customer_amount_od,
         CAST(sum(total_amount_p) AS DECIMAL(28,2)) AS total_customer_amount_p
  FROM fct GROUP BY customer_id
),
months AS (
  SELECT CAST(m AS DATE) AS cohort_month FROM (
    SELECT unnest(generate_series(min(date_trunc('month', order_date)), max(date_trunc('month', order_date)),
                                  INTERVAL 1 MONTH)) AS m FROM fct) WHERE m IS NOT NULL
),
members AS (
  SELECT CAST(date_trunc('month', d.date_of_first_order) AS DATE) AS cohort_month, d.country AS cohort_country,
         count(d.customer_id_numeric) AS customer_count, list_sort(list(d.customer_id_numeric)) AS ids,
         sum(r.total_customer_amount_od) AS od, sum(r.total_customer_amount_p) AS p
  FROM dim_customer d LEFT JOIN cust_revenue r ON d.customer_id = r.customer_id
  WHERE d.date_of_first_order IS NOT NULL GROUP BY 1, 2
),
cohorts AS (
  SELECT g.cohort_month, g.cohort_country, CAST(coalesce(m.customer_count, 0) AS BIGINT) AS customer_count,
         coalesce(m.ids, CAST([] AS BIGINT[])) AS customer_ids,
         CAST(coalesce(m.od, 0) AS DECIMAL(28,2)) AS total_cohort_amount_od,
         CAST(coalesce(m.p, 0) AS DECIMAL(28,2)) AS total_cohort_amount_p
  FROM (SELECT cohort_month, cohort_country FROM months,
        (SELECT DISTINCT country AS cohort_country FROM dim_customer)) g
  LEFT JOIN members m ON g.cohort_month = m.cohort_month AND g.cohort_country = m.cohort_country
),
lifetime AS (
  SELECT c.customer_id_numeric, CAST(sum(r.total_customer_amount_od) AS DECIMAL(28,2)) AS total_customer_amount_od,
         CAST(sum(r.total_customer_amount_p) AS DECIMAL(28,2)) AS total_customer_amount_p
  FROM cust_revenue r LEFT JOIN stg_customers c ON r.customer_id = c.customer_id GROUP BY 1
)
"""

FCT_SALES = PRELUDE + "SELECT * FROM fct"
DIM_CUSTOMER = PRELUDE + "SELECT * FROM dim_customer"
DIM_MONTHLY_COHORTS = PRELUDE + "SELECT * FROM cohorts"
STG_CUSTOMERS = PRELUDE + "SELECT * FROM stg_customers"
STG_ORDERS = PRELUDE + "SELECT * FROM stg_orders"

STG_CATEGORIES = PRELUDE + """
SELECT category_id, category_name, description,
       CASE WHEN regexp_full_match(d, '[0-9A-Fa-f]*') AND length(d) % 2 = 0 THEN unhex(d) END AS picture
FROM (SELECT *, regexp_replace(picture, '^0[xX]', '') AS d FROM c_categories)
"""

STG_EMPLOYEES = PRELUDE + f"""
SELECT employee_id, first_name AS first_name_local, {_tr('first_name')} AS first_name_clean,
       last_name AS last_name_local, {_tr('last_name')} AS last_name_clean, birth_date, hire_date,
       address AS address_local, {_tr('address')} AS address_clean, city AS city_local,
       {_tr('city')} AS city_clean, region, postal_code, country, home_phone, extension,
       CASE WHEN regexp_full_match(d, '[0-9A-Fa-f]*') AND length(d) % 2 = 0 THEN unhex(d) END AS photo,
       photo_path
FROM (SELECT *, regexp_replace(photo, '^0[xX]', '') AS d FROM c_employees)
"""

STG_ORDER_DETAILS = PRELUDE + "SELECT order_id, product_id, unit_price, quantity, discount FROM c_lines"

STG_PRODUCTS = PRELUDE + f"""
SELECT product_id, product_name AS product_name_local, {_tr('product_name')} AS product_name_clean,
       category_id, quantity_per_unit, unit_price, units_in_stock, units_on_order, reorder_level,
       discontinued IS NOT DISTINCT FROM 1 AS discontinued_bool,
       units_in_stock < units_on_order AS backorders_bool,
       units_in_stock < reorder_level AS reorder_necessary_bool
FROM c_products
"""

STG_SHIPPERS = PRELUDE + f"""
SELECT shipper_id, company_name AS company_name_local, {_tr('company_name')} AS company_name_clean, phone
FROM c_shippers
"""


def _history(table: str, keys: list[str], with_id: bool = False) -> str:
    key_list = ", ".join(keys)
    key_text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    id_col = (" || '_' || ".join(f"CAST({k} AS VARCHAR)" for k in keys) + " AS id, ") if with_id else ""
    return f"""
SELECT {id_col}*, md5({key_text} || '|' || strftime(uploaded_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       uploaded_at AS updated_at, uploaded_at AS valid_from,
       lead(uploaded_at) OVER (PARTITION BY {key_list} ORDER BY uploaded_at) AS valid_to
FROM (SELECT DISTINCT * FROM {table})
"""


HISTORY_CATEGORIES = _history("categories", ["category_id"])
HISTORY_SHIPPERS = _history("shippers", ["shipper_id"])
HISTORY_EMPLOYEES = _history("employees", ["employee_id"])
HISTORY_CUSTOMERS = _history("customers", ["customer_id"])
HISTORY_PRODUCTS = _history("products", ["product_id"])
HISTORY_ORDERS = _history("order_headers", ["order_id"])
HISTORY_ORDER_DETAILS = _history("order_details", ["order_id", "product_id"], with_id=True)

_CUSTOMER_VERSIONS = """(SELECT *, lead(uploaded_at) OVER (PARTITION BY customer_id ORDER BY uploaded_at) AS valid_to
  FROM (SELECT DISTINCT * FROM customers))"""

CUSTOMERS_AS_OF = f"""
SELECT customer_id, company_name, contact_name, contact_title, address, city, region, postal_code, country,
       phone, fax, uploaded_at AS valid_from
FROM {_CUSTOMER_VERSIONS}
WHERE uploaded_at <= TIMESTAMP '1998-01-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '1998-01-01 00:00:00' < valid_to)
"""

SALES_WITH_CUSTOMER_AS_OF_ORDER = PRELUDE + f"""
SELECT l.order_id, l.product_id, o.customer_id, o.order_date, h.uploaded_at AS customer_valid_from,
       h.company_name, h.city, h.country
FROM c_lines l LEFT JOIN c_orders o ON l.order_id = o.order_id
LEFT JOIN {_CUSTOMER_VERSIONS} h ON h.customer_id = o.customer_id AND h.uploaded_at <= o.order_date
  AND (h.valid_to IS NULL OR o.order_date < h.valid_to)
"""

REGIONAL_SALES_AS_RECORDED = PRELUDE + f"""
, placed AS (
  SELECT year(f.order_date) AS order_year, h.country AS old_country, h.region AS old_region, c.country, c.region,
         f.total_amount_od AS amount
  FROM fct f LEFT JOIN c_customers c ON c.customer_id = f.customer_id
  LEFT JOIN {_CUSTOMER_VERSIONS} h ON h.customer_id = f.customer_id AND h.uploaded_at <= f.order_date
    AND (h.valid_to IS NULL OR f.order_date < h.valid_to)
  WHERE f.order_date IS NOT NULL
)
SELECT order_year, country, region, CAST(coalesce(sum(recorded), 0) AS DECIMAL(28,2)) AS revenue_as_recorded,
       CAST(coalesce(sum(today), 0) AS DECIMAL(28,2)) AS revenue_today
FROM (SELECT order_year, old_country AS country, old_region AS region, amount AS recorded, NULL AS today FROM placed
      UNION ALL SELECT order_year, country, region, NULL, amount FROM placed)
GROUP BY order_year, country, region
"""

DIM_COUNTRY = PRELUDE + """
, v AS (SELECT country AS value, 1 AS c, 0 AS o FROM c_customers UNION ALL SELECT country, 0, 0 FROM c_employees
        UNION ALL SELECT ship_country, 0, 1 FROM c_orders)
, k AS (SELECT lower(trim(value)) AS country_key, list_sort(list(DISTINCT value)) AS spellings,
               CAST(sum(c) AS BIGINT) AS customer_count, CAST(sum(o) AS BIGINT) AS order_count
        FROM v WHERE trim(value) <> '' GROUP BY 1)
SELECT row_number() OVER (ORDER BY country_key) AS country_id, country_key, spellings, codes.code AS dialling_code,
       customer_count, order_count
FROM k LEFT JOIN codes ON codes.name = country_key
"""

CATALOGUE_PRICE_CHANGES = """
SELECT product_id, changed_at, old_price, new_price, new_price / old_price AS change_ratio FROM (
  SELECT product_id, uploaded_at AS changed_at,
         lag(unit_price) OVER (PARTITION BY product_id ORDER BY uploaded_at) AS old_price,
         unit_price AS new_price
  FROM (SELECT DISTINCT * FROM products))
WHERE old_price IS NOT NULL AND new_price IS NOT NULL AND old_price <> new_price
"""

_ATTRS = ["company_name", "contact_name", "contact_title", "address", "city", "region", "postal_code",
          "country", "phone", "fax"]

CUSTOMER_CHANGE_LOG = "WITH v AS (SELECT *, " + ", ".join(
    f"lag({a}) OVER w AS old_{a}" for a in _ATTRS) + """, row_number() OVER w AS n
  FROM (SELECT DISTINCT * FROM customers) WINDOW w AS (PARTITION BY customer_id ORDER BY uploaded_at))
""" + " UNION ALL ".join(
    f"SELECT customer_id, uploaded_at AS changed_at, '{a}' AS column_name, old_{a} AS old_value, "
    f"{a} AS new_value FROM v WHERE n > 1 AND {a} IS DISTINCT FROM old_{a}" for a in _ATTRS)

LATE_ARRIVING_ORDERS = """
SELECT order_id, order_date, first_loaded_at, days_late FROM (
  SELECT order_id, order_date, uploaded_at AS first_loaded_at,
         CAST(date_diff('day', CAST(order_date AS DATE), CAST(uploaded_at AS DATE)) AS INTEGER) AS days_late
  FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at) = 1)
WHERE order_date IS NOT NULL AND first_loaded_at > order_date + INTERVAL 14 DAY
"""

_KEY_TEXT = {
    "categories": "CAST(category_id AS VARCHAR)", "shippers": "CAST(shipper_id AS VARCHAR)",
    "employees": "CAST(employee_id AS VARCHAR)", "customers": "customer_id",
    "products": "CAST(product_id AS VARCHAR)", "order_headers": "CAST(order_id AS VARCHAR)",
    "order_details": "concat_ws('_', CAST(order_id AS VARCHAR), CAST(product_id AS VARCHAR))",
}
_CUR = {"categories": "c_categories", "shippers": "c_shippers", "employees": "c_employees",
        "customers": "c_customers", "products": "c_products", "order_headers": "c_orders",
        "order_details": "c_lines"}
_REQUIRED = {
    "categories": ["category_id", "category_name"],
    "customers": ["customer_id", "company_name", "contact_name"],
    "employees": ["employee_id", "address", "city", "postal_code", "country"],
    "order_details": ["order_id", "product_id", "unit_price", "quantity", "discount"],
    "order_headers": ["order_id", "customer_id", "employee_id", "required_date", "ship_via", "ship_country"],
    "products": ["product_id", "product_name", "category_id", "discontinued"],
    "shippers": ["shipper_id"],
}

NULL_REQUIRED_COLUMNS = PRELUDE + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_KEY_TEXT[t]} AS row_key FROM {_CUR[t]} WHERE {c} IS NULL"
    for t, cols in _REQUIRED.items() for c in cols)

_KEYS = {"categories": "category_id", "shippers": "shipper_id", "employees": "employee_id",
         "customers": "customer_id", "products": "product_id", "order_headers": "order_id",
         "order_details": "order_id, product_id"}

DUPLICATE_KEYS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_KEY_TEXT[t]} AS key_value, uploaded_at, count(*) AS occurrences "
    f"FROM {t} WHERE " + " AND ".join(f"{k.strip()} IS NOT NULL" for k in _KEYS[t].split(",")) +
    f" GROUP BY {_KEYS[t]}, uploaded_at HAVING count(*) > 1" for t in _KEYS)

_RELS = [
    ("order_details", "order_id", "c_orders", "order_id"),
    ("order_details", "product_id", "c_products", "product_id"),
    ("order_headers", "customer_id", "c_customers", "customer_id"),
    ("order_headers", "employee_id", "c_employees", "employee_id"),
    ("order_headers", "ship_via", "c_shippers", "shipper_id"),
    ("products", "category_id", "c_categories", "category_id"),
    ("employees", "reports_to", "c_employees", "CAST(employee_id AS VARCHAR)"),
]

ORPHAN_REFERENCES = PRELUDE + " UNION ALL ".join(
    f"SELECT '{t}.{c}' AS relationship, {_KEY_TEXT[t]} AS child_key, CAST({c} AS VARCHAR) AS missing_value "
    f"FROM {_CUR[t]} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for t, c, p, pc in _RELS)

OUT_OF_RANGE_VALUES = PRELUDE + """
SELECT 'employees' AS table_name, 'birth_date' AS column_name, CAST(employee_id AS VARCHAR) AS row_key,
       strftime(birth_date, '%Y-%m-%d %H:%M:%S') AS value FROM c_employees
 WHERE NOT CAST(birth_date AS DATE) BETWEEN DATE '1920-01-01' AND DATE '1982-01-01'
UNION ALL SELECT 'employees', 'hire_date', CAST(employee_id AS VARCHAR), strftime(hire_date, '%Y-%m-%d %H:%M:%S')
 FROM c_employees WHERE NOT CAST(hire_date AS DATE) BETWEEN DATE '1938-01-01' AND DATE '2000-01-01'
UNION ALL SELECT 'order_headers', 'order_date', CAST(order_id AS VARCHAR), strftime(order_date, '%Y-%m-%d %H:%M:%S')
 FROM c_orders WHERE NOT CAST(order_date AS DATE) BETWEEN DATE '1990-01-01' AND DATE '1999-12-31'
UNION ALL SELECT 'order_headers', 'required_date', CAST(order_id AS VARCHAR), strftime(required_date, '%Y-%m-%d %H:%M:%S')
 FROM c_orders WHERE NOT CAST(required_date AS DATE) BETWEEN DATE '1990-01-01' AND DATE '1999-12-31'
UNION ALL SELECT 'order_headers', 'shipped_date', CAST(order_id AS VARCHAR), strftime(shipped_date, '%Y-%m-%d %H:%M:%S')
 FROM c_orders WHERE NOT CAST(shipped_date AS DATE) BETWEEN DATE '1990-01-01' AND DATE '1999-12-31'
UNION ALL SELECT 'order_details', 'discount', concat_ws('_', CAST(order_id AS VARCHAR), CAST(product_id AS VARCHAR)),
 CAST(discount AS VARCHAR) FROM c_lines WHERE NOT discount BETWEEN 0 AND 1
UNION ALL SELECT 'products', 'discontinued', CAST(product_id AS VARCHAR), CAST(discontinued AS VARCHAR)
 FROM c_products WHERE discontinued NOT IN (0, 1)
"""

ORDER_DATE_SEQUENCE_VIOLATIONS = PRELUDE + """
SELECT order_id, 'required_before_order' AS rule, order_date, required_date AS offending_date
FROM c_orders WHERE required_date < order_date
UNION ALL
SELECT order_id, 'shipped_before_order', order_date, shipped_date FROM c_orders WHERE shipped_date < order_date
"""

_PRICE_MISMATCH = """
SELECT l.order_id, l.product_id, l.unit_price AS line_unit_price, p.unit_price AS catalogue_unit_price
FROM c_lines l JOIN c_products p ON l.product_id = p.product_id WHERE l.unit_price <> p.unit_price
"""
ORDER_PRICE_MISMATCHES = PRELUDE + _PRICE_MISMATCH

_PAIRS = [("ship_name", "company_name"), ("ship_address", "address"), ("ship_city", "city"),
          ("ship_region", "region"), ("ship_postal_code", "postal_code"), ("ship_country", "country")]
_SHIP_MISMATCH = " UNION ALL ".join(
    f"SELECT '{c}' AS attribute, o.order_id, o.customer_id, o.{s} AS value, k.{c} AS reference_value "
    f"FROM c_orders o JOIN c_customers k ON o.customer_id = k.customer_id WHERE o.{s} <> k.{c}"
    for s, c in _PAIRS)
SHIPPING_ADDRESS_MISMATCHES = PRELUDE + _SHIP_MISMATCH

MISMATCH_SUMMARY = PRELUDE + f"""
SELECT attribute, count(*) AS mismatched_rows, count(DISTINCT customer_id) AS distinct_entities
FROM ({_SHIP_MISMATCH}) GROUP BY attribute
UNION ALL
SELECT 'unit_price', count(*), count(DISTINCT product_id) FROM ({_PRICE_MISMATCH}) HAVING count(*) > 0
"""

_ENCODED = {
    "customers": ["company_name", "contact_name"],
    "employees": ["first_name", "last_name", "address", "city", "region"],
    "order_headers": ["ship_name", "ship_address", "ship_city", "ship_region"],
    "products": ["product_name"],
    "shippers": ["company_name"],
}
ENCODING_ERRORS = PRELUDE + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_KEY_TEXT[t]} AS row_key, {c} AS value "
    f"FROM {_CUR[t]} WHERE contains({c}, '�')" for t, cols in _ENCODED.items() for c in cols)

FACT_AMOUNT_VIOLATIONS = PRELUDE + f"""
SELECT order_id, product_id, 'total_amount_od' AS amount_column, total_amount_od AS amount FROM fct
WHERE total_amount_od <= 0 OR total_amount_od <> {_amount('unit_price_orderdetails')}
UNION ALL
SELECT order_id, product_id, 'total_amount_p', total_amount_p FROM fct
WHERE total_amount_p <= 0 OR total_amount_p <> {_amount('unit_price_products')}
"""

LOAD_VOLUME_BY_BATCH = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, uploaded_at, count(*) AS row_count,
       count(DISTINCT ({_KEYS[t]})) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t} x WHERE x.uploaded_at = o.uploaded_at)) AS repeated_rows
FROM {t} o GROUP BY uploaded_at""" for t in _KEYS)

COHORT_GRID_ROW_COUNT = PRELUDE + """
SELECT * FROM (
  SELECT (SELECT count(DISTINCT country) FROM dim_customer) * (SELECT count(*) FROM months) AS expected_rows,
         (SELECT count(*) FROM cohorts WHERE cohort_country IS NOT NULL) AS actual_rows)
WHERE expected_rows <> actual_rows
"""

CUSTOMER_REVENUE_RANK = PRELUDE + """
, r AS (SELECT customer_id, CAST(sum(total_amount_od) AS DECIMAL(28,2)) AS revenue_od,
               CAST(sum(total_amount_p) AS DECIMAL(28,2)) AS revenue_p
        FROM fct WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, revenue_od, revenue_p,
       CASE WHEN revenue_od IS NOT NULL THEN row_number() OVER (
         ORDER BY revenue_od IS NULL, revenue_od DESC, customer_id) END AS rank_od,
       CASE WHEN revenue_p IS NOT NULL THEN row_number() OVER (
         ORDER BY revenue_p IS NULL, revenue_p DESC, customer_id) END AS rank_p
FROM r
"""

TOP_CUSTOMERS = PRELUDE + """
, r AS (SELECT customer_id, CAST(sum(total_amount_od) AS DECIMAL(28,2)) AS od,
               CAST(sum(total_amount_p) AS DECIMAL(28,2)) AS p
        FROM fct WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT * FROM (
  SELECT 'od' AS price_source, row_number() OVER (ORDER BY od DESC, customer_id) AS position, customer_id,
         od AS revenue FROM r WHERE od IS NOT NULL
  UNION ALL
  SELECT 'p', row_number() OVER (ORDER BY p DESC, customer_id), customer_id, p FROM r WHERE p IS NOT NULL)
WHERE position <= 10
"""

ORDER_REVENUE_TOTALS = PRELUDE + "SELECT * FROM order_totals"
CUSTOMER_LIFETIME_REVENUE = PRELUDE + "SELECT * FROM lifetime"
SALES_MONTH_SPINE = PRELUDE + "SELECT cohort_month AS month_start FROM months"

COHORT_MEMBER_REVENUE = PRELUDE + """
SELECT c.cohort_month, c.cohort_country, m.id AS customer_id_numeric,
       CAST(coalesce(l.total_customer_amount_od, 0) AS DECIMAL(28,2)) AS total_customer_amount_od,
       CAST(coalesce(l.total_customer_amount_p, 0) AS DECIMAL(28,2)) AS total_customer_amount_p
FROM cohorts c, (SELECT DISTINCT cohort_month AS cm, cohort_country AS cc, unnest(customer_ids) AS id FROM cohorts) m
LEFT JOIN lifetime l ON l.customer_id_numeric = m.id
WHERE c.cohort_month = m.cm AND c.cohort_country IS NOT DISTINCT FROM m.cc
"""

PHONE_NUMBERS_E164 = PRELUDE + f"""
SELECT table_name, column_name, row_key, raw_value, k.code AS dialling_code, {_e164('raw_value', 'k.code')} AS e164
FROM (
  SELECT 'customers' AS table_name, 'phone' AS column_name, customer_id AS row_key, phone AS raw_value,
         country FROM c_customers
  UNION ALL SELECT 'customers', 'fax', customer_id, fax, country FROM c_customers
  UNION ALL SELECT 'employees', 'home_phone', CAST(employee_id AS VARCHAR), home_phone, country FROM c_employees
  UNION ALL SELECT 'shippers', 'phone', CAST(shipper_id AS VARCHAR), phone, 'USA' FROM c_shippers
) s LEFT JOIN codes k ON k.name = lower(trim(s.country))
"""

MONTHLY_SALES_BY_COUNTRY = PRELUDE + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, customer_country,
       CAST(sum(total_amount_od) AS DECIMAL(28,2)) AS revenue_od, CAST(sum(total_amount_p) AS DECIMAL(28,2)) AS revenue_p,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM fct WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_SALES_BY_CATEGORY = PRELUDE + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, category_name,
       CAST(sum(total_amount_od) AS DECIMAL(28,2)) AS revenue_od, CAST(sum(total_amount_p) AS DECIMAL(28,2)) AS revenue_p,
       CAST(sum(quantity) AS BIGINT) AS units
FROM fct WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_CATEGORY = PRELUDE + """
SELECT category_name, position, product_id, revenue_od FROM (
  SELECT category_name, product_id, revenue_od,
         row_number() OVER (PARTITION BY category_name ORDER BY revenue_od DESC, product_id) AS position
  FROM (SELECT category_name, product_id, CAST(sum(total_amount_od) AS DECIMAL(28,2)) AS revenue_od
        FROM fct GROUP BY 1, 2) WHERE revenue_od IS NOT NULL)
WHERE position <= 5
"""

SHIPPER_PERFORMANCE = PRELUDE + """
SELECT ship_via, CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS orders,
       count(*) FILTER (WHERE shipped_bool) AS shipped,
       CASE WHEN count(delayed_bool) > 0 THEN (count(*) FILTER (WHERE delayed_bool))::DOUBLE / count(delayed_bool) END
         AS late_share,
       avg(processing_time) AS mean_processing_days, sum(freight) AS freight_total
FROM stg_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

EMPLOYEE_SALES_BY_YEAR = PRELUDE + """
SELECT e.employee_id, e.order_year, m.last_name, e.order_count, e.revenue_od FROM (
  SELECT o.employee_id, CAST(year(f.order_date) AS INTEGER) AS order_year, count(DISTINCT f.order_id) AS order_count,
         CAST(sum(f.total_amount_od) AS DECIMAL(28,2)) AS revenue_od
  FROM fct f LEFT JOIN c_orders o ON f.order_id = o.order_id GROUP BY 1, 2) e
LEFT JOIN c_employees m ON e.employee_id = m.employee_id
"""

CUSTOMER_ORDER_GAPS = PRELUDE + """
, o AS (SELECT order_id, customer_id, order_date FROM c_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
d AS (SELECT customer_id, order_date, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS prev
      FROM (SELECT DISTINCT customer_id, order_date FROM o))
SELECT o.order_id, o.customer_id, o.order_date, d.prev AS previous_order_date,
       CAST(date_diff('day', CAST(d.prev AS DATE), CAST(o.order_date AS DATE)) AS INTEGER) AS days_since_previous
FROM o JOIN d ON o.customer_id = d.customer_id AND o.order_date = d.order_date
"""

COHORT_RETENTION_MATRIX = PRELUDE + """
, a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM fct
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER)
         AS month_offset, count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM a JOIN c USING (customer_id) JOIN s ON s.cohort_month = c.cohort_month GROUP BY 1, 2
"""

CUSTOMER_RFM = PRELUDE + """
SELECT customer_id, CAST(date_diff('day', CAST(max(order_date) AS DATE), DATE '2000-01-01') AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency, CAST(sum(total_amount_od) AS DECIMAL(28,2)) AS monetary
FROM fct WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date < TIMESTAMP '2000-01-01'
GROUP BY 1
"""

REORDER_ALERTS = PRELUDE + """
SELECT product_id, product_name, units_in_stock, units_on_order, reorder_level,
       reorder_level - units_in_stock - units_on_order AS shortfall
FROM c_products WHERE units_in_stock < reorder_level AND discontinued IS DISTINCT FROM 1
"""

ORDERS_WITHOUT_LINES = PRELUDE + """
SELECT order_id, customer_id, order_date FROM c_orders
WHERE order_id NOT IN (SELECT order_id FROM c_lines)
"""

CUSTOMERS_WITHOUT_ORDERS = PRELUDE + """
SELECT c.customer_id, c.company_name, c.country, f.first_loaded_at FROM c_customers c
JOIN (SELECT customer_id, min(uploaded_at) AS first_loaded_at FROM customers GROUP BY 1) f USING (customer_id)
WHERE c.customer_id NOT IN (SELECT customer_id FROM c_orders WHERE customer_id IS NOT NULL)
"""

PRODUCT_PAIR_COUNTS = PRELUDE + """
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
FROM c_lines a JOIN c_lines b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
"""

NEW_VS_RETURNING_REVENUE_BY_MONTH = PRELUDE + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, new_customer_bool, count(*) AS line_count,
       CAST(sum(total_amount_od) AS DECIMAL(28,2)) AS revenue_od, CAST(sum(total_amount_p) AS DECIMAL(28,2)) AS revenue_p
FROM fct WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

YEARLY_REVENUE_GROWTH = PRELUDE + """
, y AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, customer_country,
               CAST(sum(total_amount_od) AS DECIMAL(28,2)) AS revenue_od
        FROM fct WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT y.order_year, y.customer_country, y.revenue_od, p.revenue_od AS previous_revenue_od,
       CASE WHEN p.revenue_od <> 0 THEN y.revenue_od::DOUBLE / p.revenue_od::DOUBLE - 1 END AS growth
FROM y LEFT JOIN y p ON p.order_year = y.order_year - 1 AND p.customer_country IS NOT DISTINCT FROM y.customer_country
"""

PRICE_SOURCE_GAP_BY_PRODUCT = PRELUDE + """
SELECT product_id, count(*) AS lines, CAST(sum(total_amount_od) AS DECIMAL(28,2)) AS revenue_od,
       CAST(sum(total_amount_p) AS DECIMAL(28,2)) AS revenue_p,
       CAST(sum(total_amount_p) - sum(total_amount_od) AS DECIMAL(28,2)) AS gap,
       count(*) FILTER (WHERE unit_price_orderdetails <> unit_price_products) AS mismatched_lines
FROM fct GROUP BY 1
"""

_TEXT_COLUMNS = {
    "categories": ["category_name", "description", "picture"],
    "shippers": ["company_name", "phone"],
    "employees": ["last_name", "first_name", "title", "title_of_courtesy", "address", "city", "region",
                  "postal_code", "country", "home_phone", "photo", "notes", "reports_to", "photo_path"],
    "customers": ["customer_id", "company_name", "contact_name", "contact_title", "address", "city", "region",
                  "postal_code", "country", "phone", "fax"],
    "products": ["product_name", "quantity_per_unit"],
    "order_headers": ["customer_id", "ship_name", "ship_address", "ship_city", "ship_region",
                      "ship_postal_code", "ship_country"],
}
COLUMN_VALUE_COUNTS = PRELUDE + """
SELECT table_name, column_name, value, value_count,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY value_count DESC, value COLLATE "C") AS rank_in_column
FROM (SELECT table_name, column_name, value, count(*) AS value_count FROM (
""" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value FROM {_CUR[t]}"
    for t, cols in _TEXT_COLUMNS.items() for c in cols) + """
) WHERE value IS NOT NULL GROUP BY 1, 2, 3)
"""

TABLE_PREVIEW = PRELUDE + """
SELECT * EXCLUDE (uploaded_at) FROM c_orders ORDER BY order_id LIMIT 5
"""

STREAM_ORDER_HISTORY = HISTORY_ORDERS

STREAM_SALES_FACT = FCT_SALES

STREAM_DAILY_REVENUE_BY_COUNTRY = PRELUDE + """
SELECT CAST(order_date AS DATE) AS order_day, customer_country,
       CAST(sum(total_amount_od) AS DECIMAL(28,2)) AS revenue_od
FROM fct WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_DEDUP_ORDER_LINES = "SELECT DISTINCT * FROM order_details"

_PARENTS = {
    "order_details": [("order_id", "order_headers", "order_id"), ("product_id", "products", "product_id")],
    "order_headers": [("customer_id", "customers", "customer_id"), ("employee_id", "employees", "employee_id"),
                      ("ship_via", "shippers", "shipper_id")],
    "products": [("category_id", "categories", "category_id")],
    "employees": [("reports_to", "employees", "CAST(employee_id AS VARCHAR)")],
}


def _load_quality(table: str) -> str:
    parents = _PARENTS.get(table, [])
    joins = "".join(
        f" LEFT JOIN (SELECT {pk} AS k, min(uploaded_at) AS f FROM {p} GROUP BY 1) p{i} ON t.{c} = p{i}.k"
        for i, (c, p, pk) in enumerate(parents))
    orphan = " + ".join(
        f"(CASE WHEN t.{c} IS NOT NULL AND (p{i}.k IS NULL OR p{i}.f > t.uploaded_at) THEN 1 ELSE 0 END)"
        for i, (c, _, _) in enumerate(parents)) or "0"
    return (f"SELECT '{table}' AS table_name, t.uploaded_at, count(*) AS row_count, "
            f"count(*) - count(DISTINCT ({', '.join('t.' + k.strip() for k in _KEYS[table].split(','))})) AS repeated_keys, "
            f"count(*) FILTER (WHERE {orphan} > 0) AS orphan_refs FROM {table} t{joins} GROUP BY t.uploaded_at")


LOAD_QUALITY_BY_BATCH = " UNION ALL ".join(_load_quality(t) for t in _KEYS)

ORDER_PRICE_VS_CATALOGUE_AT_ORDER = PRELUDE + """
, pv AS (SELECT *, lead(uploaded_at) OVER (PARTITION BY product_id ORDER BY uploaded_at) AS valid_to
         FROM (SELECT DISTINCT * FROM products))
SELECT l.order_id, l.product_id, o.order_date, l.unit_price AS line_unit_price,
       pv.unit_price AS catalogue_price_at_order, cp.unit_price AS current_catalogue_price,
       l.unit_price - pv.unit_price AS gap_at_order
FROM c_lines l LEFT JOIN c_orders o ON l.order_id = o.order_id
LEFT JOIN pv ON pv.product_id = l.product_id AND pv.uploaded_at <= o.order_date
  AND (pv.valid_to IS NULL OR o.order_date < pv.valid_to)
LEFT JOIN c_products cp ON cp.product_id = l.product_id
"""


def _count(table: str, check: str, column: str, source: str, where: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{check}' AS check_name, '{column}' AS column_name, "
            f"count(*) AS failures FROM {source} WHERE {where}")


def _source_checks() -> list[str]:
    parts = []
    for t, cols in _REQUIRED.items():
        parts += [_count(t, "not_null", c, _CUR[t], f"{c} IS NULL") for c in cols]
    for c, lo, hi in [("birth_date", "1920-01-01", "1982-01-01"), ("hire_date", "1938-01-01", "2000-01-01")]:
        parts.append(_count("employees", "range", c, "c_employees",
                            f"NOT CAST({c} AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}'"))
    for c in ["order_date", "required_date", "shipped_date"]:
        parts.append(_count("order_headers", "range", c, "c_orders",
                            f"NOT CAST({c} AS DATE) BETWEEN DATE '1990-01-01' AND DATE '1999-12-31'"))
    parts.append(_count("order_details", "range", "discount", "c_lines", "NOT discount BETWEEN 0 AND 1"))
    parts.append(_count("products", "accepted_values", "discontinued", "c_products", "discontinued NOT IN (0, 1)"))
    parts.append(_count("order_headers", "expression", "required_date", "c_orders", "NOT required_date >= order_date"))
    parts.append(_count("order_headers", "expression", "shipped_date", "c_orders", "NOT shipped_date >= order_date"))
    for t, cols in _ENCODED.items():
        parts += [_count(t, "encoding", c, _CUR[t], f"contains({c}, '�')") for c in cols]
    for t, keys in _KEYS.items():
        single = "," not in keys
        name = "unique" if single else "unique_combination"
        not_null = f"WHERE {keys} IS NOT NULL " if single else ""
        parts.append(f"SELECT '{t}', '{name}', '{keys}', count(*) FROM (SELECT {keys} FROM {_CUR[t]} {not_null}"
                     f"GROUP BY {keys} HAVING count(*) > 1)")
    for t, c, p, pc in _RELS:
        parts.append(_count(t, "relationships", c, _CUR[t],
                            f"{c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"))
    parts.append(_count("order_details", "property_matches", "unit_price",
                        "c_lines l JOIN c_products p ON l.product_id = p.product_id", "l.unit_price <> p.unit_price"))
    for s, c in _PAIRS:
        parts.append(_count("order_headers", "property_matches", s,
                            "c_orders o JOIN c_customers k ON o.customer_id = k.customer_id", f"o.{s} <> k.{c}"))
    return parts


SOURCE_QUALITY_REPORT = PRELUDE + "SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (" + \
    " UNION ALL ".join(_source_checks()) + ")"

MART_QUALITY_REPORT = PRELUDE + """
, checks AS (
""" + " UNION ALL ".join(
    [_count("dim_monthly_cohorts", "not_null", c, "cohorts", f"{c} IS NULL")
     for c in ["cohort_month", "cohort_country", "customer_count", "total_cohort_amount_od", "total_cohort_amount_p"]]
    + [_count("dim_monthly_cohorts", "count_matches_array", "customer_count", "cohorts",
              "customer_count <> coalesce(len(customer_ids), 0)")]
    + ["SELECT 'dim_monthly_cohorts', 'unique_combination', 'cohort_month, cohort_country', count(*) FROM "
       "(SELECT 1 FROM cohorts GROUP BY cohort_month, cohort_country HAVING count(*) > 1)",
       "SELECT 'dim_monthly_cohorts', 'sum_matches_rows', 'customer_count', CASE WHEN "
       "(SELECT coalesce(sum(customer_count), 0) FROM cohorts) <> "
       "(SELECT count(*) FROM dim_customer WHERE date_of_first_order IS NOT NULL) THEN 1 ELSE 0 END",
       "SELECT 'dim_monthly_cohorts', 'row_count', 'cohort_country', CASE WHEN "
       "(SELECT count(DISTINCT country) FROM dim_customer) * (SELECT count(*) FROM months) <> "
       "(SELECT count(*) FROM cohorts WHERE cohort_country IS NOT NULL) THEN 1 ELSE 0 END"]
    + [f"SELECT 'dim_monthly_cohorts', 'aggregates_match', 'total_cohort_amount_{x}', CASE WHEN "
       f"(SELECT coalesce(sum(total_cohort_amount_{x}), 0) FROM cohorts) <> "
       f"(SELECT coalesce(sum(total_amount_{x}), 0) FROM fct) THEN 1 ELSE 0 END" for x in ["od", "p"]]
    + [q for x, price in [("od", "unit_price_orderdetails"), ("p", "unit_price_products")] for q in [
        _count("fct_sales", "positive", f"total_amount_{x}", "fct", f"total_amount_{x} <= 0"),
        _count("fct_sales", "recomputed", f"total_amount_{x}", "fct", f"total_amount_{x} <> {_amount(price)}")]]
) + """)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM checks
"""

STOCK_COVER_BY_PRODUCT = PRELUDE + """
, bound AS (SELECT CASE WHEN last_day(d) = d THEN CAST(date_trunc('month', d) AS DATE)
                        ELSE CAST(date_trunc('month', d) - INTERVAL 1 MONTH AS DATE) END AS last_month
            FROM (SELECT max(CAST(order_date AS DATE)) AS d FROM fct)),
rate AS (SELECT product_id, coalesce(sum(quantity), 0) / 3.0 AS avg_monthly_units FROM fct, bound
         WHERE order_date IS NOT NULL
           AND CAST(date_trunc('month', order_date) AS DATE) <= last_month
           AND CAST(date_trunc('month', order_date) AS DATE) > last_month - INTERVAL 3 MONTH
         GROUP BY product_id)
SELECT p.product_id, p.product_name, p.units_in_stock, p.units_on_order,
       coalesce(r.avg_monthly_units, 0.0) AS avg_monthly_units,
       CASE WHEN r.avg_monthly_units > 0 THEN p.units_in_stock / r.avg_monthly_units END AS months_of_cover,
       p.units_in_stock < p.reorder_level AS needs_reorder
FROM c_products p LEFT JOIN rate r ON p.product_id = r.product_id
"""

ORDER_FULFILMENT_BY_MONTH = PRELUDE + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, count(*) AS orders,
       (count(*) FILTER (WHERE shipped_bool))::DOUBLE / count(*) AS shipped_share,
       CASE WHEN count(delayed_bool) > 0 THEN (count(*) FILTER (WHERE delayed_bool))::DOUBLE / count(delayed_bool) END
         AS late_share,
       avg(processing_time) AS mean_processing_days, sum(freight) AS freight_total
FROM stg_orders WHERE order_date IS NOT NULL GROUP BY 1
"""

EMPLOYEE_REPORTING_CHAIN = PRELUDE + """
, edges AS (
  SELECT e.employee_id, m.employee_id AS manager_id
  FROM c_employees e LEFT JOIN c_employees m ON e.reports_to = CAST(m.employee_id AS VARCHAR)
),
walk AS (
  WITH RECURSIVE w(employee_id, path, nxt, cycle) AS (
    SELECT employee_id, [employee_id], manager_id, false FROM edges
    UNION ALL
    SELECT w.employee_id,
           CASE WHEN list_contains(w.path, w.nxt) THEN w.path ELSE list_append(w.path, w.nxt) END,
           CASE WHEN list_contains(w.path, w.nxt) THEN NULL ELSE e.manager_id END,
           list_contains(w.path, w.nxt)
    FROM w JOIN edges e ON e.employee_id = w.nxt
    WHERE w.nxt IS NOT NULL
  )
  SELECT * FROM w WHERE nxt IS NULL
)
SELECT w.employee_id, d.manager_id, CAST(len(w.path) - 1 AS INTEGER) AS depth, w.path[-1] AS top_id, w.path, w.cycle
FROM walk w JOIN edges d ON d.employee_id = w.employee_id
"""
