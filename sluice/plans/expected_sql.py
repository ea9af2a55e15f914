"""Plain SQL (DuckDB dialect) stating the result of the queries whose result SQL can state.

Each constant is a whole query over the delivered tables, registered as views under their table
names. It is written independently of the Spark plans (window functions and recursive CTEs
instead of pre-aggregation and iterative joins) and serves as the independent answer the
tests compare the Spark results with. DuckDB's one-argument ``trim`` also removes other
spaces, so padding is removed with ``trim(x, ' ')``, as Spark's ``trim`` does.
"""

from __future__ import annotations


def _t(x: str) -> str:
    return f"trim(CAST({x} AS VARCHAR), ' ')"


def ts(x: str) -> str:
    """The strict ISO timestamp rule: date, date-time, or date-time with Z/offset (to UTC)."""
    t = _t(x)
    d = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    dt = d + "[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
    return (f"(CASE WHEN regexp_full_match({t}, '{d}') THEN try_cast({t} AS TIMESTAMP) "
            f"WHEN regexp_full_match({t}, '{dt}') THEN try_cast({t} AS TIMESTAMP) "
            f"WHEN regexp_full_match({t}, '{dt}(Z|[+-][0-9]{{2}}:[0-9]{{2}})') "
            f"THEN timezone('UTC', try_cast({t} AS TIMESTAMPTZ)) END)")


def blank(x: str) -> str:
    return f"({x} IS NULL OR {_t(x)} = '')"


def money(x: str, signed: bool = True) -> str:
    c = f"replace(trim({x}, ' '), ',', '')"
    pattern = ("-?" if signed else "") + r"[0-9]+(\.[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({c}, '{pattern}') THEN try_cast({c} AS DECIMAL(14,2)) END)"


STATUS = ("CASE lower(trim(order_status, ' ')) WHEN 'placed' THEN 'Placed' WHEN 'shipped' THEN 'Shipped' "
          "WHEN 'in transit' THEN 'Shipped' WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled' "
          "WHEN 'canceled' THEN 'Cancelled' WHEN 'returned' THEN 'Returned' END")

REQUIRED_TEXT = "Mandatory field is null or empty"
CUSTOMER_REQUIRED = f"({blank('customer_id')} OR {blank('first_name')} OR {blank('email')})"

# Current record per order: newest parsed change (NULL oldest), ties to the later delivered line.
CURRENT_ORDERS_CTE = f"""
oh AS (SELECT *, {STATUS} AS st, {ts('last_modified_date')} AS modified_at FROM order_headers),
ranked AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS change_count,
                  row_number() OVER (PARTITION BY order_id
                                     ORDER BY modified_at DESC NULLS LAST, landing_file DESC, line_no DESC) AS rn
           FROM oh WHERE st IS NOT NULL),
cur AS (SELECT order_id, st AS order_status, {ts('order_date')} AS order_date,
               trim(customer_id, ' ') AS customer_id, {money('order_value')} AS order_value,
               modified_at, change_count
        FROM ranked WHERE rn = 1)"""

# One row per distinct sold-or-not item of a known current order (the gold fact).
FACT_CTE = CURRENT_ORDERS_CTE + """,
items AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY received_at) AS irn
                         FROM order_lines) WHERE irn = 1),
fact AS (SELECT i.order_item_id, i.order_id, i.product_id, c.customer_id, c.order_status,
                CAST(i.created_at AS DATE) AS order_day, i.quantity, i.unit_price,
                CAST(i.quantity AS DOUBLE) * CAST(i.unit_price AS DOUBLE)
                  * (1.0 - coalesce(i.discount_pct, 0.0) / 100.0) AS line_amount,
                i.received_at, i.created_at
         FROM items i JOIN cur c ON i.order_id = c.order_id
         WHERE i.quantity >= 1 AND i.unit_price IS NOT NULL),
sold AS (SELECT * FROM fact WHERE order_status NOT IN ('Cancelled', 'Returned'))"""

# Walk of the category tree: the last step of each category's walk.
CATEGORY_WALK_CTE = """
walk AS (
  SELECT category_id AS id, category_id AS cur, parent_category_id AS par, 0 AS depth,
         trim(category_name, ' ') AS path, [category_id] AS seen
  FROM product_categories
  UNION ALL
  SELECT w.id, p.category_id, p.parent_category_id, w.depth + 1,
         trim(p.category_name, ' ') || ' > ' || w.path, list_append(w.seen, p.category_id)
  FROM walk w JOIN product_categories p ON p.category_id = w.par
  WHERE NOT list_contains(w.seen, p.category_id)),
ends AS (SELECT w.*, CASE WHEN w.par IS NULL THEN 'root'
                          WHEN NOT EXISTS (SELECT 1 FROM product_categories q WHERE q.category_id = w.par)
                          THEN 'dangling' ELSE 'cycle' END AS how
         FROM walk w QUALIFY row_number() OVER (PARTITION BY w.id ORDER BY w.depth DESC) = 1),
roots AS (SELECT e.id AS category_id, CASE WHEN e.how = 'cycle' THEN NULL ELSE r.name END AS root_category_name
          FROM ends e LEFT JOIN (SELECT category_id, trim(category_name, ' ') AS name FROM product_categories) r
          ON r.category_id = e.cur)"""

TRIM_AND_NORMALIZE_EMAIL_SQL = """
SELECT landing_file, line_no, trim(customer_id, ' ') AS customer_id, trim(first_name, ' ') AS first_name,
       trim(city, ' ') AS city, lower(trim(email, ' ')) AS email
FROM shoppers"""

REQUIRED_CHECK_ORDER_HEADERS_SQL = f"""
SELECT landing_file, line_no, order_id,
       CASE WHEN {blank('customer_id')} OR {blank('order_date')} OR {blank('order_value')}
            THEN '{REQUIRED_TEXT}' END AS validation_reason
FROM order_headers"""

STANDARDIZE_ORDER_STATUS_SQL = f"""
SELECT landing_file, line_no, coalesce({STATUS}, order_status) AS order_status FROM order_headers"""

PARSE_TIMESTAMPS_ORDERS_SQL = f"""
SELECT landing_file, line_no, {ts('order_date')} AS order_date, {ts('last_modified_date')} AS last_modified_date
FROM order_headers"""

PHONE_POSTAL_SQL = """
WITH d AS (SELECT landing_file, line_no, phone_number, postal_code,
                  regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits FROM shoppers)
SELECT landing_file, line_no,
       CASE WHEN length(digits) = 12 AND starts_with(digits, '91') THEN substr(digits, 3) ELSE digits END
         AS phone_digits,
       CASE WHEN phone_number IS NULL THEN NULL
            ELSE length(CASE WHEN length(digits) = 12 AND starts_with(digits, '91') THEN substr(digits, 3)
                             ELSE digits END) = 10 END AS phone_ok,
       CASE WHEN postal_code IS NULL THEN NULL
            ELSE regexp_full_match(trim(postal_code, ' '), '[0-9]{6}') END AS postal_ok
FROM d"""

# Customers checks: required first, then the first passing row per exact id by file and line.
CUSTOMER_TAGGED_CTE = f"""
req AS (SELECT *, {CUSTOMER_REQUIRED} AS failed FROM shoppers),
tagged AS (SELECT *, CASE WHEN failed THEN '{REQUIRED_TEXT}'
                          WHEN row_number() OVER (PARTITION BY customer_id, failed ORDER BY landing_file, line_no) > 1
                          THEN 'Duplicate record based on key(s): customer_id' END AS validation_reason
           FROM req)"""

QUARANTINE_CUSTOMERS_SQL = f"""
WITH {CUSTOMER_TAGGED_CTE}
SELECT customer_id, first_name, email, last_modified_date, landing_file, line_no, validation_reason
FROM tagged WHERE validation_reason IS NOT NULL"""

SILVER_REFINE_CUSTOMERS_SQL = f"""
WITH {CUSTOMER_TAGGED_CTE}
SELECT trim(customer_id, ' ') AS customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
       trim(city, ' ') AS city, trim(state, ' ') AS state, trim(address, ' ') AS address,
       trim(address_type, ' ') AS address_type, {ts('signup_datetime')} AS signup_datetime,
       lower(trim(email, ' ')) AS email, trim(phone_number, ' ') AS phone_number,
       CASE lower(trim(gender, ' ')) WHEN 'm' THEN 'Male' WHEN 'male' THEN 'Male' WHEN 'f' THEN 'Female'
            WHEN 'female' THEN 'Female' ELSE trim(gender, ' ') END AS gender,
       {ts('date_of_birth')} AS date_of_birth, {ts('last_modified_date')} AS last_modified_date,
       trim(is_active, ' ') AS is_active, trim(postal_code, ' ') AS postal_code, trim(country, ' ') AS country,
       trim(landing_file, ' ') AS landing_file, line_no
FROM tagged WHERE validation_reason IS NULL"""

BAD_RECORD_GATE_CUSTOMERS_SQL = f"""
WITH {CUSTOMER_TAGGED_CTE},
c AS (SELECT count(*) AS total_rows,
             count(*) FILTER (WHERE validation_reason = '{REQUIRED_TEXT}') AS required_rejects,
             count(*) FILTER (WHERE validation_reason LIKE 'Duplicate%') AS duplicate_rejects
      FROM tagged)
SELECT total_rows, required_rejects, duplicate_rejects, required_rejects + duplicate_rejects AS rejected_rows,
       CASE WHEN total_rows = 0 THEN 0.0 ELSE 100.0 * (required_rejects + duplicate_rejects) / total_rows END
         AS rejected_pct,
       100 * (required_rejects + duplicate_rejects) <= 5 * total_rows AS passed
FROM c"""

ORDER_ITEMS_TAGGED_CTE = f"""
req AS (SELECT *, (order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL) AS failed
        FROM order_lines),
tagged AS (SELECT *, CASE WHEN failed THEN '{REQUIRED_TEXT}'
                          WHEN row_number() OVER (PARTITION BY order_item_id, failed ORDER BY received_at) > 1
                          THEN 'Duplicate record based on key(s): order_item_id' END AS validation_reason
           FROM req)"""

REJECT_COUNTS_ORDER_ITEMS_SQL = f"""
WITH {ORDER_ITEMS_TAGGED_CTE},
per AS (SELECT validation_reason, count(*) AS rejected_rows FROM tagged
        WHERE validation_reason IS NOT NULL GROUP BY validation_reason)
SELECT validation_reason, rejected_rows FROM per
UNION ALL SELECT 'TOTAL', coalesce(sum(rejected_rows), 0) FROM per"""

SILVER_REFINE_ORDER_ITEMS_SQL = f"""
WITH {ORDER_ITEMS_TAGGED_CTE}
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_pct, created_at, received_at
FROM tagged WHERE validation_reason IS NULL"""

CUSTOM_RULES_ORDER_ITEMS_SQL = f"""
WITH t AS (SELECT *, CASE WHEN order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL
                          THEN '{REQUIRED_TEXT}'
                          WHEN quantity NOT BETWEEN 1 AND 100 THEN 'quantity out of range' END AS validation_reason
           FROM order_lines)
SELECT order_item_id, received_at, quantity, unit_price, discount_pct, validation_reason,
       CASE WHEN validation_reason IS NULL
            THEN CAST(quantity AS DOUBLE) * CAST(unit_price AS DOUBLE) * (1.0 - coalesce(discount_pct, 0.0) / 100.0)
       END AS line_amount
FROM t"""

UNIQUE_CHECK_HOT_PRODUCT_SQL = """
SELECT order_item_id, order_id, product_id, received_at,
       CASE WHEN row_number() OVER (PARTITION BY order_id, product_id
                                    ORDER BY received_at, order_item_id, created_at) > 1
            THEN 'Duplicate record based on key(s): order_id, product_id' END AS validation_reason
FROM order_lines"""

REPEATED_ITEM_DELIVERIES_SQL = """
SELECT order_item_id, count(*) AS deliveries, count(DISTINCT received_at) AS distinct_arrivals,
       count(*) - count(DISTINCT received_at) AS exact_copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT (order_id, product_id, quantity, unit_price, discount_pct, created_at)) > 1 AS conflicting
FROM order_lines GROUP BY order_item_id HAVING count(*) >= 2"""

LATE_ARRIVALS_DAILY_SQL = """
WITH d AS (SELECT created_at, date_diff('microsecond', created_at, received_at) AS us FROM order_lines)
SELECT CAST(created_at AS DATE) AS event_day, count(*) AS items,
       count(*) FILTER (WHERE us > 3600000000) AS late_1h, count(*) FILTER (WHERE us > 86400000000) AS late_1d,
       count(*) FILTER (WHERE us < 0) AS early, max(CAST(trunc(us / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM d GROUP BY 1"""

PRODUCT_PRICE_PARSE_SQL = f"""
WITH p AS (SELECT product_id, price, {money('price', signed=False)} AS price_value FROM catalog_products)
SELECT product_id, price, price_value,
       CASE WHEN price_value IS NOT NULL AND price_value > 0 THEN 'ok'
            WHEN price IS NULL OR trim(price, ' ') = '' THEN 'missing' ELSE 'unreadable' END AS price_status
FROM p"""

ORDER_CURRENT_STATUS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_id, order_status, order_date, customer_id, order_value, modified_at, change_count FROM cur"""

ORDER_STATUS_DURATIONS_SQL = f"""
WITH oh AS (SELECT order_id, {STATUS} AS st, {ts('last_modified_date')} AS m FROM order_headers),
p AS (SELECT order_id, min(m) FILTER (WHERE st = 'Placed') AS placed_at,
             min(m) FILTER (WHERE st = 'Shipped') AS shipped_at,
             min(m) FILTER (WHERE st = 'Delivered') AS delivered_at
      FROM oh WHERE st IS NOT NULL AND m IS NOT NULL GROUP BY order_id)
SELECT order_id, placed_at, shipped_at, delivered_at,
       date_diff('microsecond', placed_at, shipped_at) / 3600000000.0 AS hours_to_ship,
       date_diff('microsecond', shipped_at, delivered_at) / 3600000000.0 AS hours_to_deliver
FROM p"""

ORDER_STATUS_FUNNEL_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
reached AS (SELECT order_id, bool_or(st = 'Placed') AS placed, bool_or(st = 'Shipped') AS shipped,
                   bool_or(st = 'Delivered') AS delivered, bool_or(st = 'Cancelled') AS cancelled,
                   bool_or(st = 'Returned') AS returned
            FROM oh WHERE st IS NOT NULL GROUP BY order_id)
SELECT CAST(date_trunc('month', c.order_date) AS DATE) AS order_month,
       count(*) FILTER (WHERE placed) AS placed, count(*) FILTER (WHERE shipped) AS shipped,
       count(*) FILTER (WHERE delivered) AS delivered, count(*) FILTER (WHERE cancelled) AS cancelled,
       count(*) FILTER (WHERE returned) AS returned
FROM reached r JOIN cur c USING (order_id) GROUP BY 1"""

CUSTOMER_CURRENT_UPSERT_SQL = f"""
WITH live AS (SELECT *, trim(customer_id, ' ') AS k, {ts('last_modified_date')} AS modified_at
              FROM shoppers WHERE NOT {CUSTOMER_REQUIRED}),
r AS (SELECT *, count(*) OVER (PARTITION BY k) AS version_count,
             row_number() OVER (PARTITION BY k ORDER BY modified_at DESC NULLS LAST, landing_file DESC, line_no DESC)
               AS rn FROM live)
SELECT k AS customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
       trim(city, ' ') AS city, lower(trim(email, ' ')) AS email, trim(gender, ' ') AS gender,
       trim(is_active, ' ') AS is_active, modified_at, version_count
FROM r WHERE rn = 1"""

CUSTOMER_DAILY_MERGE_SQL = f"""
WITH live AS (SELECT *, trim(customer_id, ' ') AS k, {ts('last_modified_date')} AS modified_at
              FROM shoppers WHERE NOT {CUSTOMER_REQUIRED}),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY modified_at DESC NULLS LAST, landing_file DESC,
                                   line_no DESC) AS rn FROM live)
SELECT k AS customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
       trim(city, ' ') AS city, lower(trim(email, ' ')) AS email, trim(gender, ' ') AS gender,
       trim(is_active, ' ') AS is_active, modified_at
FROM r WHERE rn = 1"""

CUSTOMER_HISTORY_SQL = f"""
WITH live AS (SELECT *, trim(customer_id, ' ') AS k, {ts('last_modified_date')} AS vf
              FROM shoppers WHERE NOT {CUSTOMER_REQUIRED}),
v AS (SELECT * FROM live WHERE vf IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY k, vf ORDER BY landing_file DESC, line_no DESC) = 1)
SELECT k AS customer_id, vf AS valid_from, lead(vf) OVER (PARTITION BY k ORDER BY vf) AS valid_to,
       lead(vf) OVER (PARTITION BY k ORDER BY vf) IS NULL AS is_current, city,
       lower(trim(email, ' ')) AS email, trim(is_active, ' ') AS is_active
FROM v"""

WISHLIST_CURRENT_SQL = """
WITH r AS (SELECT *, trim(customer_id, ' ') AS k, count(*) OVER (PARTITION BY trim(customer_id, ' '), product_id) AS saves,
                  row_number() OVER (PARTITION BY trim(customer_id, ' '), product_id
                                     ORDER BY added_at DESC, wishlist_id DESC) AS rn
           FROM wishlist_entries)
SELECT k AS customer_id, product_id, wishlist_id, added_at, saves FROM r WHERE rn = 1 AND removed_at IS NULL"""

FIELD_COUNT = ("CASE WHEN line = '' THEN 0 ELSE length(regexp_replace(line, '\"[^\"]*\"', '', 'g')) "
               "- length(replace(regexp_replace(line, '\"[^\"]*\"', '', 'g'), ',', '')) + 1 END")

MALFORMED_LANDING_LINES_SQL = f"""
WITH c AS (SELECT file_path, line_no, line, {FIELD_COUNT} AS field_count FROM landing_lines WHERE line_no <> 1)
SELECT file_path, line_no, field_count,
       CASE WHEN line = '' THEN 'blank line' WHEN field_count < 16 THEN 'too few fields' ELSE 'too many fields' END
         AS reason
FROM c WHERE line = '' OR field_count <> 16"""

LANDING_FILE_AUDIT_SQL = f"""
WITH c AS (SELECT file_path, line_no, line,
                  line_no <> 1 AND NOT regexp_full_match(line, '[\\x00-\\x20]*') AS data,
                  split_part(line, ',', 1) AS first_field, {FIELD_COUNT} AS n FROM landing_lines),
ok AS (SELECT *, data AND n = 16 AS good FROM c),
rep AS (SELECT file_path, sum(cnt - 1) AS repeated_ids
        FROM (SELECT file_path, first_field, count(*) AS cnt FROM ok WHERE good GROUP BY 1, 2) GROUP BY 1)
SELECT file_path, count(*) AS total_lines, count(*) FILTER (WHERE data) AS data_lines,
       count(*) FILTER (WHERE good) AS well_formed_lines, coalesce(max(rep.repeated_ids), 0) AS repeated_ids
FROM ok LEFT JOIN rep USING (file_path) GROUP BY file_path"""

EMAIL_VALIDITY_REPORT_SQL = """
WITH n AS (SELECT landing_file, line_no, customer_id, lower(trim(email, ' ')) AS e, trim(customer_id, ' ') AS k
           FROM shoppers),
s AS (SELECT *, CASE WHEN e IS NULL OR e = '' THEN 'blank'
                     WHEN NOT (regexp_full_match(e, '[^@]+@[^@]*')
                               AND regexp_full_match(split_part(e, '@', 2), '.+[.].+')) THEN 'malformed'
                     ELSE 'valid' END AS st FROM n),
owners AS (SELECT e, count(DISTINCT k) AS o FROM s WHERE st = 'valid' GROUP BY e)
SELECT landing_file, line_no, customer_id, s.e AS email,
       CASE WHEN st = 'valid' AND o >= 2 THEN 'shared' ELSE st END AS email_status
FROM s LEFT JOIN owners USING (e)"""

ORPHAN_REFERENCES_SQL = """
SELECT 'item_order' AS kind, CAST(order_id AS VARCHAR) AS ref_value, count(*) AS ref_count FROM order_lines l
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id) GROUP BY 1, 2
UNION ALL
SELECT 'order_customer', trim(customer_id, ' '), count(*) FROM order_headers h
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE trim(s.customer_id, ' ') = trim(h.customer_id, ' ')) GROUP BY 1, 2
UNION ALL
SELECT 'product_category', CAST(category_id AS VARCHAR), count(*) FROM catalog_products p
WHERE category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_categories c WHERE c.category_id = p.category_id) GROUP BY 1, 2
UNION ALL
SELECT 'item_product', CAST(product_id AS VARCHAR), count(*) FROM order_lines l
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.product_id = l.product_id) GROUP BY 1, 2"""

CO_PURCHASE_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity >= 1 AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS baskets FROM b)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together,
       count(*) / max(n.baskets) AS support
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id, n
GROUP BY 1, 2 HAVING count(*) >= 3"""

FACT_ORDER_ITEMS_SQL = f"""
WITH {FACT_CTE}
SELECT order_item_id, order_id, product_id, customer_id, order_status, order_day, quantity, unit_price,
       line_amount, received_at
FROM fact"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {FACT_CTE}
SELECT customer_id, count(DISTINCT order_id) AS orders, sum(line_amount) AS revenue,
       min(order_day) AS first_order_day, max(order_day) AS last_order_day,
       sum(line_amount) / count(DISTINCT order_id) AS avg_order_value
FROM sold WHERE customer_id IS NOT NULL GROUP BY customer_id"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {FACT_CTE},
p AS (SELECT product_id, sum(line_amount) AS revenue, sum(quantity) AS units FROM sold
      WHERE product_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, p.product_id,
       trim(c.product_name, ' ') AS product_name, revenue, units
FROM p LEFT JOIN catalog_products c USING (product_id)
QUALIFY row_number() OVER (ORDER BY revenue DESC, product_id) <= 20"""

GUEST_VS_REGISTERED_SQL = f"""
WITH {FACT_CTE},
keys AS (SELECT DISTINCT trim(customer_id, ' ') AS k FROM shoppers)
SELECT CAST(date_trunc('month', order_day) AS DATE) AS month,
       CASE WHEN customer_id = '100000' THEN 'guest'
            WHEN customer_id IN (SELECT k FROM keys) THEN 'registered' ELSE 'unknown' END AS segment,
       sum(line_amount) AS revenue, count(DISTINCT order_id) AS orders
FROM sold GROUP BY 1, 2"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
o AS (SELECT customer_id, order_id, order_date FROM cur
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_status <> 'Cancelled'),
f AS (SELECT customer_id, min(order_date) AS first FROM o GROUP BY 1),
r AS (SELECT f.customer_id, f.first,
             EXISTS (SELECT 1 FROM o WHERE o.customer_id = f.customer_id AND o.order_date > f.first
                     AND o.order_date <= f.first + INTERVAL 90 DAY) AS rep FROM f)
SELECT CAST(date_trunc('month', first) AS DATE) AS first_month, count(*) AS customers,
       count(*) FILTER (WHERE rep) AS repeaters, count(*) FILTER (WHERE rep) / count(*) AS rate
FROM r GROUP BY 1"""

WISHLIST_CONVERSION_SQL = f"""
WITH {FACT_CTE},
s AS (SELECT wishlist_id, trim(customer_id, ' ') AS c, product_id, added_at FROM wishlist_entries)
SELECT product_id, count(*) AS saves,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM sold x WHERE x.customer_id = s.c AND x.product_id = s.product_id
                                      AND x.created_at >= s.added_at
                                      AND x.created_at <= s.added_at + INTERVAL 30 DAY)) AS converted,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM sold x WHERE x.customer_id = s.c AND x.product_id = s.product_id
                                      AND x.created_at >= s.added_at
                                      AND x.created_at <= s.added_at + INTERVAL 30 DAY)) / count(*) AS rate
FROM s GROUP BY product_id"""

CATEGORY_PATHS_SQL = f"""
WITH RECURSIVE {CATEGORY_WALK_CTE}
SELECT id AS category_id, CASE WHEN how = 'cycle' THEN NULL ELSE cur END AS root_id,
       CASE WHEN how = 'cycle' THEN NULL ELSE depth END AS depth,
       CASE WHEN how = 'cycle' THEN NULL ELSE path END AS path, how = 'dangling' AS dangling_parent
FROM ends"""

DAILY_REVENUE_BY_ROOT_CATEGORY_SQL = f"""
WITH RECURSIVE {CATEGORY_WALK_CTE}, {FACT_CTE}
SELECT s.order_day, coalesce(r.root_category_name, 'Uncategorized') AS root_category,
       sum(s.line_amount) AS revenue, sum(s.quantity) AS units, count(DISTINCT s.order_id) AS orders
FROM sold s LEFT JOIN catalog_products p ON p.product_id = s.product_id
LEFT JOIN roots r ON r.category_id = p.category_id
GROUP BY 1, 2"""

DIM_PRODUCTS_SQL = f"""
WITH RECURSIVE {CATEGORY_WALK_CTE}
SELECT p.product_id, trim(p.product_name, ' ') AS product_name, upper(trim(p.brand, ' ')) AS brand,
       {money('p.price')} AS price, p.category_id, trim(c.category_name, ' ') AS category_name,
       r.root_category_name,
       CASE WHEN lower(trim(p.is_active, ' ')) IN ('true', 'yes', '1', 'y') THEN true
            WHEN lower(trim(p.is_active, ' ')) IN ('false', 'no', '0', 'n') THEN false END AS is_active
FROM catalog_products p LEFT JOIN product_categories c ON c.category_id = p.category_id
LEFT JOIN roots r ON r.category_id = p.category_id"""

_PROFILE_COLUMNS = ["customer_id", "first_name", "last_name", "city", "state", "address", "address_type",
                    "signup_datetime", "email", "phone_number", "gender", "date_of_birth", "last_modified_date",
                    "is_active", "postal_code", "country", "landing_file", "line_no"]

COLUMN_PROFILE_CUSTOMERS_SQL = f"""
WITH l AS (SELECT unnest([{", ".join(repr(c) for c in _PROFILE_COLUMNS)}]) AS column_name,
                  unnest([{", ".join(f"CAST({c} AS VARCHAR)" for c in _PROFILE_COLUMNS)}]) AS v
           FROM shoppers)
SELECT column_name, count(*) AS total_rows, count(*) FILTER (WHERE v IS NULL) AS null_count,
       count(*) FILTER (WHERE v IS NOT NULL AND trim(v, ' ') = '') AS blank_count,
       count(DISTINCT v) AS distinct_count, CAST(min(length(v)) AS INTEGER) AS min_length,
       CAST(max(length(v)) AS INTEGER) AS max_length
FROM l GROUP BY column_name"""

DORMANT_CUSTOMERS_SQL = f"""
WITH {FACT_CTE},
live AS (SELECT *, trim(customer_id, ' ') AS k, {ts('last_modified_date')} AS m FROM shoppers
         WHERE NOT {CUSTOMER_REQUIRED}),
curc AS (SELECT k, lower(trim(email, ' ')) AS email, lower(trim(is_active, ' ')) AS act FROM live
         QUALIFY row_number() OVER (PARTITION BY k ORDER BY m DESC NULLS LAST, landing_file DESC, line_no DESC) = 1),
ref AS (SELECT max(order_day) AS d FROM sold),
last AS (SELECT customer_id, max(order_day) AS last_order_day FROM sold WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.k AS customer_id, c.email, l.last_order_day,
       CAST(date_diff('day', l.last_order_day, ref.d) AS INTEGER) AS days_since
FROM curc c LEFT JOIN last l ON l.customer_id = c.k, ref
WHERE c.act IN ('true', 'yes', '1', 'y')
  AND (l.last_order_day IS NULL OR date_diff('day', l.last_order_day, ref.d) > 180)"""

CUSTOMER_RFM_SQL = f"""
WITH {FACT_CTE},
clv AS (SELECT customer_id, CAST(date_diff('day', max(order_day), DATE '2025-12-31') AS INTEGER) AS recency_days,
               count(DISTINCT order_id) AS frequency, sum(line_amount) AS monetary
        FROM sold WHERE customer_id IS NOT NULL GROUP BY 1),
n AS (SELECT count(*) AS n FROM clv)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (SELECT count(*) FROM clv b WHERE b.recency_days > a.recency_days) / n.n) AS INTEGER)
         AS r_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM clv b WHERE b.frequency < a.frequency) / n.n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM clv b WHERE b.monetary < a.monetary) / n.n) AS INTEGER) AS m_score
FROM clv a, n"""

SIGNUP_COHORT_RETENTION_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
signup AS (SELECT trim(customer_id, ' ') AS k,
                  CAST(date_trunc('month', min({ts('signup_datetime')})) AS DATE) AS cohort_month
           FROM shoppers GROUP BY 1 HAVING min({ts('signup_datetime')}) IS NOT NULL),
act AS (SELECT DISTINCT customer_id AS k, CAST(date_trunc('month', order_date) AS DATE) AS m FROM cur
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM signup GROUP BY 1),
a AS (SELECT s.cohort_month, CAST(date_diff('month', s.cohort_month, a.m) AS INTEGER) AS months_after,
             count(*) AS active
      FROM signup s JOIN act a USING (k) WHERE a.m >= s.cohort_month GROUP BY 1, 2)
SELECT a.cohort_month, months_after, cohort_size, active, active / cohort_size AS share
FROM a JOIN sizes USING (cohort_month)"""

ORDER_VALUE_RECONCILIATION_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
items AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY received_at) AS irn
                         FROM order_lines) WHERE irn = 1 AND quantity IS NOT NULL AND unit_price IS NOT NULL),
iv AS (SELECT order_id, sum(CAST(quantity AS DOUBLE) * CAST(unit_price AS DOUBLE)
                            * (1.0 - coalesce(discount_pct, 0.0) / 100.0)) AS v, count(*) AS n
       FROM items GROUP BY 1)
SELECT c.order_id, c.order_value AS reported_value, coalesce(iv.v, 0.0) AS items_value,
       coalesce(iv.n, 0) AS item_count, CAST(c.order_value AS DOUBLE) - coalesce(iv.v, 0.0) AS difference
FROM cur c LEFT JOIN iv USING (order_id)
WHERE c.order_value IS NULL OR abs(CAST(c.order_value AS DOUBLE) - coalesce(iv.v, 0.0)) > 1.0"""

CLEANSE_CHAIN_PRODUCTS_SQL = f"""
SELECT product_id, trim(product_name, ' ') AS product_name, trim(brand, ' ') AS brand, trim(price, ' ') AS price,
       {ts('listing_date')} AS listing_date, {ts('last_modified_date')} AS last_modified_date,
       CASE WHEN lower(trim(is_active, ' ')) IN ('true', 'yes', '1', 'y') THEN 'true'
            WHEN lower(trim(is_active, ' ')) IN ('false', 'no', '0', 'n') THEN 'false'
            ELSE trim(is_active, ' ') END AS is_active
FROM catalog_products"""

BRAND_REVENUE_SHARE_SQL = f"""
WITH {FACT_CTE},
b AS (SELECT CAST(date_trunc('month', s.order_day) AS DATE) AS month,
             coalesce(upper(trim(p.brand, ' ')), 'UNKNOWN') AS brand, sum(s.line_amount) AS revenue
      FROM sold s LEFT JOIN catalog_products p USING (product_id) GROUP BY 1, 2)
SELECT month, brand, revenue, revenue / sum(revenue) OVER (PARTITION BY month) AS share FROM b"""

SILVER_REFINE_ORDERS_SQL = f"""
WITH req AS (SELECT *, ({blank('order_id')} OR {blank('customer_id')} OR {blank('order_status')}
                        OR {blank('last_modified_date')}) AS failed FROM order_headers),
t AS (SELECT *, CASE WHEN failed THEN 'x'
                     WHEN row_number() OVER (PARTITION BY order_id, order_status, last_modified_date, failed
                                             ORDER BY landing_file, line_no) > 1 THEN 'd' END AS r FROM req)
SELECT order_id, {ts('order_date')} AS order_date, trim(customer_id, ' ') AS customer_id,
       coalesce({STATUS}, trim(order_status, ' ')) AS order_status,
       trim(order_value, ' ') AS order_value, {ts('last_modified_date')} AS last_modified_date,
       trim(landing_file, ' ') AS landing_file, line_no
FROM t WHERE r IS NULL"""

_SHOPPER_COLUMNS = ["customer_id", "first_name", "last_name", "city", "state", "address", "address_type",
                    "signup_datetime", "email", "phone_number", "gender", "date_of_birth", "last_modified_date",
                    "is_active", "postal_code", "country", "landing_file", "line_no"]


def _shoppers_with(replacements: dict[str, str]) -> str:
    cols = [f"{replacements[c]} AS {c}" if c in replacements else c for c in _SHOPPER_COLUMNS]
    return "SELECT " + ", ".join(cols) + " FROM shoppers"


_GENDER = ("CASE lower(trim({c}, ' ')) WHEN 'm' THEN 'Male' WHEN 'male' THEN 'Male' WHEN 'f' THEN 'Female' "
           "WHEN 'female' THEN 'Female' ELSE {c} END")

SHOPPERS_TRIMMED_SQL = _shoppers_with({c: f"trim({c}, ' ')" for c in _SHOPPER_COLUMNS if c != "line_no"})
SHOPPERS_EMAIL_NORMALIZED_SQL = _shoppers_with({"email": "lower(trim(email, ' '))"})
SHOPPERS_DATES_PARSED_SQL = _shoppers_with({c: ts(c) for c in ("signup_datetime", "date_of_birth",
                                                                 "last_modified_date")})
SHOPPERS_GENDER_STANDARDIZED_SQL = _shoppers_with({"gender": _GENDER.format(c="gender")})
SHOPPERS_CLEANSED_SQL = _shoppers_with({
    **{c: f"trim({c}, ' ')" for c in _SHOPPER_COLUMNS if c != "line_no"},
    "email": "lower(trim(email, ' '))",
    **{c: ts(c) for c in ("signup_datetime", "date_of_birth", "last_modified_date")},
    "gender": _GENDER.format(c="trim(gender, ' ')"),
})
SHOPPERS_REQUIRED_TAGGED_SQL = (
    "SELECT *, CASE WHEN " + CUSTOMER_REQUIRED + f" THEN '{REQUIRED_TEXT}' END AS validation_reason FROM shoppers")
SHOPPERS_UNIQUE_TAGGED_SQL = """
SELECT *, CASE WHEN row_number() OVER (PARTITION BY customer_id ORDER BY landing_file, line_no) > 1
               THEN 'Duplicate record based on key(s): customer_id' END AS validation_reason
FROM shoppers"""
SHOPPERS_CHECK_CHAIN_SQL = f"WITH {CUSTOMER_TAGGED_CTE} SELECT {', '.join(_SHOPPER_COLUMNS)}, validation_reason FROM tagged"
SHOPPERS_REJECT_COUNTS_SQL = f"""
WITH {CUSTOMER_TAGGED_CTE},
per AS (SELECT validation_reason, count(*) AS rejected_rows FROM tagged
        WHERE validation_reason IS NOT NULL GROUP BY validation_reason)
SELECT validation_reason, rejected_rows FROM per
UNION ALL SELECT 'TOTAL', coalesce(sum(rejected_rows), 0) FROM per"""
PRODUCTS_LAYER_SCAN_SQL = "SELECT * FROM catalog_products WHERE is_active = 'true'"

# Every sold item meets the versions of its customer by their validity intervals.
SALES_BY_CITY_SQL = f"""
WITH {FACT_CTE}, history AS ({CUSTOMER_HISTORY_SQL})
SELECT CAST(date_trunc('month', s.order_day) AS DATE) AS month, nullif(trim(h.city, ' '), '') AS city,
       sum(s.line_amount) AS revenue, count(DISTINCT s.order_id) AS orders
FROM sold s LEFT JOIN history h ON h.customer_id = s.customer_id AND h.valid_from <= s.created_at
     AND (s.created_at < h.valid_to OR h.valid_to IS NULL)
GROUP BY 1, 2"""

# The first view keeps only rows known by the end of each item's day, then picks items and statuses anew.
REVENUE_RESTATEMENT_SQL = f"""
WITH {FACT_CTE},
early AS (SELECT *, CAST(created_at AS DATE) AS day FROM order_lines
          WHERE received_at < CAST(created_at AS DATE) + INTERVAL 1 DAY
          QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY received_at) = 1),
seen AS (SELECT e.*, oh.st FROM early e JOIN oh ON oh.order_id = e.order_id AND oh.st IS NOT NULL
              AND (oh.modified_at IS NULL OR oh.modified_at < e.day + INTERVAL 1 DAY)
         WHERE e.quantity >= 1 AND e.unit_price IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY order_item_id
                                    ORDER BY modified_at DESC NULLS LAST, landing_file DESC, line_no DESC) = 1),
both_views AS (
  SELECT day AS order_day, CAST(quantity AS DOUBLE) * CAST(unit_price AS DOUBLE) * (1.0 - coalesce(discount_pct, 0.0) / 100.0)
           AS first_amount, 0.0 AS final_amount, 1 AS first_item, 0 AS final_item
  FROM seen WHERE st NOT IN ('Cancelled', 'Returned')
  UNION ALL SELECT order_day, 0.0, line_amount, 0, 1 FROM sold)
SELECT order_day, sum(first_amount) AS first_revenue, sum(final_amount) AS final_revenue,
       sum(first_item) AS first_items, sum(final_item) AS final_items
FROM both_views GROUP BY 1"""

PUBLISH_GOLD_SQL = " UNION ALL ".join(
    f"SELECT '{layer}' AS gold_layer, (SELECT count(*) FROM ({sql})) AS gold_rows" for layer, sql in {
        "dim_categories": CATEGORY_PATHS_SQL, "dim_customers": CUSTOMER_CURRENT_UPSERT_SQL,
        "dim_order_items": FACT_ORDER_ITEMS_SQL, "fact_orders": ORDER_CURRENT_STATUS_SQL,
        "dim_products": DIM_PRODUCTS_SQL, "dim_wishlist": WISHLIST_CURRENT_SQL}.items())

_ADDRESS_TYPE = ("CASE lower(trim(address_type, ' ')) WHEN 'home' THEN 'Home' WHEN 'office' THEN 'Office' "
                 "WHEN 'other' THEN 'Others' WHEN 'others' THEN 'Others' END")
_COUNTRY = ("CASE lower(trim(country, ' ')) WHEN 'norvania' THEN 'NV' WHEN 'nv' THEN 'NV' WHEN 'estmark' THEN 'EM' "
            "WHEN 'em' THEN 'EM' WHEN 'sudrelle' THEN 'SR' WHEN 'sr' THEN 'SR' END")
ADDRESS_STANDARDIZATION_SQL = f"""
WITH a AS (SELECT 'shoppers' AS source_table, landing_file, line_no, customer_id, address_type, country FROM shoppers
           UNION ALL SELECT 'address_book', landing_file, line_no, customer_id, address_type, country FROM address_book),
m AS (SELECT *, {_ADDRESS_TYPE} AS t, {_COUNTRY} AS c FROM a)
SELECT source_table, landing_file, line_no, customer_id, coalesce(t, address_type) AS address_type,
       coalesce(c, country) AS country,
       CASE WHEN t IS NULL AND NOT {blank('address_type')} AND c IS NULL AND NOT {blank('country')} THEN 'address_type, country'
            WHEN t IS NULL AND NOT {blank('address_type')} THEN 'address_type'
            WHEN c IS NULL AND NOT {blank('country')} THEN 'country' END AS unmapped
FROM m"""
