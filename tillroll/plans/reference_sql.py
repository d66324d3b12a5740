"""DuckDB SQL stating what the jobs return, used to test them.

Each statement reads the extracts as views named after them
(``receipts``, ``receipt_lines``, ``shoppers``, ``products``, ``stores``,
``countries``, ``categories``).  The shared common table expressions
spell out the warehouse's rules once: the earliest-received header of a
receipt, the distinct lines, the reject reasons, the fact and both
dimensions built from empty.
"""

from tillroll.plans.placeholders import PLACEHOLDER_SQL
from tillroll.plans.stores import MISSING_STORE_DAYS_SQL
from tillroll.plans.tax import MONTHLY_TAX_RETURN_SQL

STAR_CTES = """
header AS (
    SELECT receipt_id, received_at AS first_received_at, shopper_id, store_id, channel, status,
           payment_method, ordered_at
    FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY received_at) AS rn FROM receipts)
    WHERE rn = 1
),
line AS (
    SELECT DISTINCT ON (receipt_id, line_no) receipt_id, line_no, product_id, quantity, unit_price, discount,
           promo_codes
    FROM receipt_lines
),
known_customer AS (SELECT DISTINCT shopper_id FROM shoppers WHERE shopper_id IS NOT NULL),
known_product AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
classified AS (
    SELECT l.*, h.first_received_at, h.shopper_id, h.store_id, h.channel, h.status, h.ordered_at,
           CASE WHEN h.shopper_id IS NOT NULL AND kc.shopper_id IS NULL THEN 'unknown_customer'
                WHEN kp.product_id IS NULL THEN 'unknown_product'
                WHEN l.quantity IS NULL OR l.unit_price IS NULL THEN 'invalid_line' END AS reason
    FROM line l JOIN header h USING (receipt_id)
    LEFT JOIN known_customer kc ON kc.shopper_id = h.shopper_id
    LEFT JOIN known_product kp ON kp.product_id = l.product_id
),
sales_fact AS (
    SELECT receipt_id, line_no, product_id, shopper_id AS customer_id, store_id,
           upper(trim(channel)) AS channel, upper(trim(status)) AS status,
           CAST(ordered_at AS DATE) AS order_date,
           CAST(year(ordered_at) * 100 + month(ordered_at) AS INTEGER) AS order_month,
           greatest(CAST(first_received_at + INTERVAL 12 HOUR AS DATE), DATE '2015-03-12') AS load_date,
           CAST(quantity AS DECIMAL(12,3)) AS quantity,
           CAST(unit_price AS DECIMAL(12,2)) AS unit_price,
           CAST(COALESCE(CAST(discount AS DECIMAL(4,2)), 0) AS DECIMAL(4,2)) AS discount,
           CAST(CAST(quantity AS DECIMAL(12,3)) * CAST(unit_price AS DECIMAL(12,2)) AS DECIMAL(18,4)) AS gross_amount,
           CAST(CAST(quantity AS DECIMAL(12,3)) * CAST(unit_price AS DECIMAL(12,2))
                * (1 - COALESCE(CAST(discount AS DECIMAL(4,2)), 0)) AS DECIMAL(18,4)) AS net_amount
    FROM classified WHERE reason IS NULL
),
dim_customer AS (
    SELECT shopper_id AS customer_id, trim(shopper_name) AS customer_name, lower(trim(email)) AS email, city,
           upper(trim(s.country_code)) AS country_code, c.country_name, c.region_name,
           upper(trim(segment)) AS segment, CAST(credit_balance AS DECIMAL(12,2)) AS credit_balance,
           joined_on, updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY updated_at DESC) AS rn FROM shoppers) s
    LEFT JOIN countries c ON c.country_code = upper(trim(s.country_code))
    WHERE rn = 1
),
dim_product AS (
    SELECT DISTINCT ON (product_id) product_id, sku, trim(product_name) AS product_name, trim(brand) AS brand,
           category_name, category_class, pack_size, CAST(list_price AS DECIMAL(12,2)) AS list_price, updated_at
    FROM products
),
store_dim AS (
    SELECT store_id, trim(store_name) AS store_name, trim(s.city) AS city, upper(trim(s.country_code)) AS country_code,
           c.country_name, c.region_name, opened_on, closed_on,
           opened_on <= DATE '2017-03-01' AND (closed_on IS NULL OR closed_on > DATE '2017-03-01') AS is_open
    FROM stores s LEFT JOIN countries c ON c.country_code = upper(trim(s.country_code))
)
"""


def _with(body: str) -> str:
    return "WITH " + STAR_CTES + body


INITIAL_WAREHOUSE_LOAD_SQL = _with("SELECT * FROM sales_fact")

SALES_REJECTS_SQL = _with("""
SELECT receipt_id, line_no, product_id, shopper_id AS customer_id, reason,
       greatest(CAST(first_received_at + INTERVAL 12 HOUR AS DATE), DATE '2015-03-12') AS load_date
FROM classified WHERE reason IS NOT NULL
""")

NET_SALES_BY_SEGMENT_CATEGORY_YEAR_SQL = _with("""
SELECT c.segment, p.category_name, CAST(year(f.order_date) AS INTEGER) AS year, count(*) AS lines,
       count(DISTINCT f.receipt_id) AS receipts, CAST(sum(f.net_amount) AS DECIMAL(28,4)) AS net_amount
FROM sales_fact f LEFT JOIN dim_customer c USING (customer_id) LEFT JOIN dim_product p USING (product_id)
GROUP BY ALL
""")

MONTHLY_NET_SALES_BY_STORE_SQL = _with("""
SELECT store_id, order_month, count(DISTINCT receipt_id) AS receipts, count(*) AS lines,
       CAST(sum(quantity) AS DECIMAL(22,3)) AS quantity, CAST(sum(gross_amount) AS DECIMAL(28,4)) AS gross_amount,
       CAST(sum(net_amount) AS DECIMAL(28,4)) AS net_amount
FROM sales_fact GROUP BY ALL
""")

DAILY_NET_SALES_SQL = _with("""
SELECT order_date, count(DISTINCT receipt_id) AS receipts, count(DISTINCT customer_id) AS customers,
       count(*) AS lines, count(*) FILTER (WHERE quantity < 0) AS return_lines,
       CAST(sum(net_amount) AS DECIMAL(28,4)) AS net_amount
FROM sales_fact GROUP BY ALL
""")

TOP_PRODUCTS_BY_MONTH_SQL = _with("""
SELECT order_month, CAST(rank AS INTEGER) AS rank, product_id, product_name, lines, net_amount FROM (
    SELECT order_month, product_id, count(*) AS lines, CAST(sum(net_amount) AS DECIMAL(28,4)) AS net_amount,
           row_number() OVER (PARTITION BY order_month ORDER BY sum(net_amount) DESC, product_id) AS rank
    FROM sales_fact GROUP BY order_month, product_id
) t LEFT JOIN dim_product USING (product_id) WHERE rank <= 10
""")

TOP_CUSTOMERS_BY_YEAR_SQL = _with("""
SELECT year, CAST(rank AS INTEGER) AS rank, customer_id, receipts, net_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY net_amount DESC, customer_id) AS rank FROM (
        SELECT CAST(year(order_date) AS INTEGER) AS year, customer_id, count(DISTINCT receipt_id) AS receipts,
               CAST(sum(net_amount) AS DECIMAL(28,4)) AS net_amount
        FROM sales_fact WHERE customer_id IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 20
""")

SALES_CUBE_CHANNEL_SEGMENT_SQL = _with("""
SELECT f.channel, c.segment, grouping(f.channel) = 1 AS all_channels, grouping(c.segment) = 1 AS all_segments,
       count(DISTINCT f.customer_id) AS customers, CAST(sum(f.net_amount) AS DECIMAL(28,4)) AS net_amount
FROM sales_fact f LEFT JOIN dim_customer c USING (customer_id)
GROUP BY CUBE (f.channel, c.segment)
""")

SALES_ROLLUP_BY_GEOGRAPHY_SQL = _with("""
SELECT year, CASE grouping(region_name, country_code, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'country'
             WHEN 3 THEN 'region' ELSE 'all' END AS level,
       region_name, country_code, store_id, count(*) AS lines, CAST(sum(net_amount) AS DECIMAL(28,4)) AS net_amount
FROM (SELECT CAST(year(f.order_date) AS INTEGER) AS year, s.region_name, s.country_code, f.store_id, f.net_amount
      FROM sales_fact f LEFT JOIN store_dim s USING (store_id))
GROUP BY GROUPING SETS ((year, region_name, country_code, store_id), (year, region_name, country_code),
                        (year, region_name), (year))
""")

STORE_RANK_IN_REGION_BY_YEAR_SQL = _with("""
SELECT year, region_name, store_id, net_amount,
       CAST(dense_rank() OVER (PARTITION BY year, region_name ORDER BY net_amount DESC) AS INTEGER) AS dense_rank,
       CASE WHEN sum(net_amount) OVER (PARTITION BY year, region_name) <> 0
            THEN CAST(net_amount AS DOUBLE) / CAST(sum(net_amount) OVER (PARTITION BY year, region_name) AS DOUBLE)
       END AS share_of_region
FROM (SELECT CAST(year(order_date) AS INTEGER) AS year, store_id, CAST(sum(net_amount) AS DECIMAL(28,4)) AS net_amount
      FROM sales_fact GROUP BY ALL) JOIN store_dim USING (store_id)
""")

CATEGORY_SHARE_BY_STORE_SQL = _with("""
SELECT store_id, category_name, net_amount,
       CASE WHEN sum(net_amount) OVER (PARTITION BY store_id) <> 0
            THEN CAST(net_amount AS DOUBLE) / CAST(sum(net_amount) OVER (PARTITION BY store_id) AS DOUBLE) END AS share
FROM (SELECT store_id, category_name, CAST(sum(net_amount) AS DECIMAL(28,4)) AS net_amount
      FROM sales_fact LEFT JOIN dim_product USING (product_id) GROUP BY ALL)
""")

NEW_VS_RETURNING_BY_MONTH_SQL = _with("""
SELECT order_month, count(*) FILTER (WHERE order_month = first_month) AS new_customers,
       count(*) FILTER (WHERE order_month > first_month) AS returning_customers,
       CAST(COALESCE(sum(net) FILTER (WHERE order_month = first_month), 0) AS DECIMAL(28,4)) AS new_net,
       CAST(COALESCE(sum(net) FILTER (WHERE order_month > first_month), 0) AS DECIMAL(28,4)) AS returning_net
FROM (SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS first_month
      FROM (SELECT customer_id, order_month, sum(net_amount) AS net
            FROM sales_fact WHERE customer_id IS NOT NULL GROUP BY 1, 2))
GROUP BY order_month
""")

BASKET_SIZE_DISTRIBUTION_SQL = _with("""
SELECT channel, lines, count(*) AS receipts,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY channel) AS share
FROM (SELECT receipt_id, any_value(channel) AS channel, count(*) AS lines FROM sales_fact GROUP BY receipt_id)
GROUP BY channel, lines
""")

MEDIAN_BASKET_VALUE_BY_STORE_SQL = _with("""
SELECT store_id, year, count(*) AS receipts, avg(CAST(value AS DOUBLE)) AS mean_value,
       quantile_cont(CAST(value AS DOUBLE), 0.5) AS median_value
FROM (SELECT receipt_id, any_value(store_id) AS store_id, CAST(any_value(year(order_date)) AS INTEGER) AS year,
             sum(net_amount) AS value FROM sales_fact GROUP BY receipt_id)
GROUP BY ALL
""")

RETURNS_BY_PRODUCT_MONTH_SQL = _with("""
SELECT product_id, order_month,
       CAST(-sum(quantity) FILTER (WHERE quantity < 0) AS DECIMAL(22,3)) AS returned_units,
       CAST(-sum(net_amount) FILTER (WHERE quantity < 0) AS DECIMAL(28,4)) AS refunded,
       CAST(COALESCE(sum(quantity) FILTER (WHERE quantity > 0), 0) AS DECIMAL(22,3)) AS sold_units,
       CASE WHEN COALESCE(sum(quantity) FILTER (WHERE quantity > 0), 0) <> 0
            THEN CAST(-sum(quantity) FILTER (WHERE quantity < 0) AS DOUBLE)
                 / CAST(sum(quantity) FILTER (WHERE quantity > 0) AS DOUBLE) END AS return_rate
FROM sales_fact GROUP BY ALL HAVING count(*) FILTER (WHERE quantity < 0) > 0
""")

SALES_BY_WEEKDAY_HOUR_SQL = _with("""
SELECT CAST(isodow(h.ordered_at) AS INTEGER) AS iso_weekday, CAST(hour(h.ordered_at) AS INTEGER) AS hour,
       count(DISTINCT f.receipt_id) AS receipts, CAST(sum(f.net_amount) AS DECIMAL(28,4)) AS net_amount
FROM sales_fact f JOIN header h USING (receipt_id) GROUP BY ALL
""")

PROMO_CODE_USAGE_SQL = _with("""
SELECT code, order_month, count(*) AS lines, count(DISTINCT receipt_id) AS receipts,
       CAST(sum(net_amount) AS DECIMAL(28,4)) AS net_amount
FROM (SELECT DISTINCT f.receipt_id, f.line_no, f.order_month, f.net_amount, upper(trim(u.code)) AS code
      FROM sales_fact f JOIN line l USING (receipt_id, line_no), unnest(l.promo_codes) AS u(code))
WHERE code IS NOT NULL AND code <> ''
GROUP BY ALL
""")

CUSTOMER_RUNNING_NET_SQL = _with("""
SELECT customer_id, order_date, day_net,
       CAST(sum(day_net) OVER (PARTITION BY customer_id ORDER BY order_date) AS DECIMAL(38,4)) AS running_net,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS INTEGER) AS purchase_days
FROM (SELECT customer_id, order_date, CAST(sum(net_amount) AS DECIMAL(28,4)) AS day_net
      FROM sales_fact WHERE customer_id IS NOT NULL GROUP BY ALL)
""")

STORE_MONTH_OVER_MONTH_SQL = _with("""
, m AS (SELECT store_id, order_month, CAST(sum(net_amount) AS DECIMAL(28,4)) AS net_amount FROM sales_fact GROUP BY ALL)
SELECT a.store_id, a.order_month, a.net_amount, b.net_amount AS prev_net,
       CASE WHEN b.net_amount <> 0 THEN CAST(a.net_amount - b.net_amount AS DOUBLE) / CAST(b.net_amount AS DOUBLE) END
       AS growth
FROM m a LEFT JOIN m b ON b.store_id = a.store_id
 AND b.order_month = CASE WHEN a.order_month % 100 = 1 THEN a.order_month - 89 ELSE a.order_month - 1 END
""".replace("\n, m AS", ", m AS", 1))

STORE_DAILY_MOVING_AVERAGE_SQL = _with("""
, d AS (SELECT store_id, order_date AS day, CAST(sum(net_amount) AS DECIMAL(28,4)) AS day_net FROM sales_fact GROUP BY ALL),
span AS (SELECT store_id, min(day) AS a, max(day) AS b FROM d GROUP BY store_id),
days AS (SELECT store_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
filled AS (SELECT store_id, day, COALESCE(d.day_net, 0)::DECIMAL(28,4) AS day_net FROM days LEFT JOIN d USING (store_id, day))
SELECT store_id, day, day_net,
       sum(CAST(day_net AS DOUBLE)) OVER (PARTITION BY store_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0
       AS avg_7d
FROM filled
""")

CUSTOMER_PURCHASE_GAPS_SQL = _with("""
, d AS (SELECT DISTINCT customer_id, order_date FROM sales_fact WHERE customer_id IS NOT NULL),
g AS (SELECT customer_id, order_date,
             order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM d)
SELECT customer_id, count(*) AS purchase_days, min(order_date) AS first_day, max(order_date) AS last_day,
       CASE WHEN count(*) > 1 THEN CAST(max(order_date) - min(order_date) AS DOUBLE) / (count(*) - 1) END AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id
""")

COHORT_RETENTION_MONTHLY_SQL = _with("""
, a AS (SELECT DISTINCT customer_id, order_month FROM sales_fact WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(order_month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month,
       CAST((order_month // 100 * 12 + order_month % 100) - (cohort_month // 100 * 12 + cohort_month % 100) AS INTEGER)
       AS months_after,
       cohort_size, count(*) AS active_customers, CAST(count(*) AS DOUBLE) / cohort_size AS retention
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_size
""")

INACTIVE_CUSTOMERS_SQL = _with("""
, last AS (SELECT customer_id, max(order_date) AS last_order_date FROM sales_fact
           WHERE customer_id IS NOT NULL AND order_date < DATE '2017-03-01' GROUP BY customer_id)
SELECT customer_id, segment, last_order_date, CAST(DATE '2017-03-01' - last_order_date AS INTEGER) AS days_inactive
FROM dim_customer LEFT JOIN last USING (customer_id)
WHERE last_order_date IS NULL OR DATE '2017-03-01' - last_order_date > 365
""")

CUSTOMER_RFM_SCORES_SQL = _with("""
, ref AS (SELECT max(order_date) + 1 AS r FROM sales_fact),
per AS (SELECT customer_id, CAST(any_value(r) - max(order_date) AS INTEGER) AS recency_days,
               count(DISTINCT receipt_id) AS frequency, CAST(sum(net_amount) AS DECIMAL(28,4)) AS monetary
        FROM sales_fact, ref WHERE customer_id IS NOT NULL AND order_date < r GROUP BY customer_id),
n AS (SELECT count(*) AS n FROM per)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1) / n) + 1 AS INTEGER) AS r_score,
  CAST(floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / n) + 1 AS INTEGER) AS f_score,
  CAST(floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / n) + 1 AS INTEGER) AS m_score
FROM per, n
""")

FACT_DIMENSION_INTEGRITY_SQL = _with("""
SELECT receipt_id, line_no, 'missing_customer' AS problem FROM sales_fact
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer)
UNION ALL
SELECT receipt_id, line_no, 'missing_product' FROM sales_fact WHERE product_id NOT IN (SELECT product_id FROM dim_product)
""")

RECONCILE_FACT_TO_SOURCES_SQL = _with("""
, src AS (
    SELECT CAST(year(ordered_at) * 100 + month(ordered_at) AS INTEGER) AS order_month, count(*) AS source_lines,
           CAST(COALESCE(sum(CAST(CAST(quantity AS DECIMAL(12,3)) * CAST(unit_price AS DECIMAL(12,2))
                * (1 - COALESCE(CAST(discount AS DECIMAL(4,2)), 0)) AS DECIMAL(18,4)))
                FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL), 0) AS DECIMAL(28,4)) AS source_net,
           count(*) FILTER (WHERE reason IS NULL) AS fact_lines,
           count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines
    FROM classified GROUP BY 1),
fct AS (SELECT order_month, CAST(sum(net_amount) AS DECIMAL(28,4)) AS fact_net FROM sales_fact GROUP BY 1)
SELECT order_month, source_lines, fact_lines, rejected_lines, source_lines - fact_lines - rejected_lines AS missing_lines,
       source_net, CAST(COALESCE(fact_net, 0) AS DECIMAL(28,4)) AS fact_net,
       CAST(source_net - COALESCE(fact_net, 0) AS DECIMAL(28,4)) AS rejected_net
FROM src LEFT JOIN fct USING (order_month)
""")

ASSIGN_LOAD_DATE_SQL = """
SELECT receipt_id, received_at,
       greatest(CAST(received_at + INTERVAL 12 HOUR AS DATE), DATE '2015-03-12') AS load_date
FROM receipts
"""

SELECT_RUN_BATCH_SQL = """
SELECT * FROM receipts
WHERE greatest(CAST(received_at + INTERVAL 12 HOUR AS DATE), DATE '2015-03-12') = DATE '2016-06-01'
"""

DAILY_BATCH_SIZES_SQL = """
WITH r AS (SELECT receipt_id, received_at, min(received_at) OVER (PARTITION BY receipt_id) AS first_at,
                  greatest(CAST(received_at + INTERVAL 12 HOUR AS DATE), DATE '2015-03-12') AS load_date FROM receipts),
nl AS (SELECT greatest(CAST(f.first_at + INTERVAL 12 HOUR AS DATE), DATE '2015-03-12') AS load_date, count(*) AS new_lines
       FROM (SELECT DISTINCT receipt_id, line_no FROM receipt_lines) l
       JOIN (SELECT receipt_id, min(received_at) AS first_at FROM receipts GROUP BY 1) f USING (receipt_id) GROUP BY 1)
SELECT load_date, count(*) AS header_rows,
       count(DISTINCT receipt_id) FILTER (WHERE received_at = first_at) AS new_receipts,
       count(*) - count(DISTINCT receipt_id) FILTER (WHERE received_at = first_at) AS later_rows, COALESCE(any_value(nl.new_lines), 0) AS new_lines
FROM r LEFT JOIN nl USING (load_date) GROUP BY load_date
"""

ARRIVAL_LAG_HISTOGRAM_SQL = """
WITH h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY received_at) AS rn FROM receipts)
           WHERE rn = 1)
SELECT CAST(CAST(received_at + INTERVAL 12 HOUR AS DATE) - CAST(ordered_at + INTERVAL 12 HOUR AS DATE) AS INTEGER)
       AS lag_runs, count(*) AS receipts, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM h GROUP BY 1
"""

CURRENT_SHOPPER_VERSIONS_SQL = """
SELECT s.* EXCLUDE (rn), v.versions
FROM (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY updated_at DESC) AS rn FROM shoppers) s
JOIN (SELECT shopper_id, count(DISTINCT updated_at) AS versions FROM shoppers GROUP BY 1) v USING (shopper_id)
WHERE rn = 1
"""

CUSTOMER_DIM_AS_OF_SQL = """
SELECT shopper_id AS customer_id, trim(shopper_name) AS customer_name, lower(trim(email)) AS email, city,
       upper(trim(s.country_code)) AS country_code, c.country_name, c.region_name,
       upper(trim(segment)) AS segment, CAST(credit_balance AS DECIMAL(12,2)) AS credit_balance, joined_on, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY updated_at DESC) AS rn FROM shoppers
      WHERE updated_at <= TIMESTAMP '2016-06-01 12:00:00') s
LEFT JOIN countries c ON c.country_code = upper(trim(s.country_code))
WHERE rn = 1
"""

CUSTOMER_DIM_HISTORY_SQL = """
SELECT shopper_id AS customer_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY shopper_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY shopper_id ORDER BY updated_at) IS NULL AS is_current,
       trim(shopper_name) AS customer_name, lower(trim(email)) AS email, city,
       upper(trim(s.country_code)) AS country_code, c.country_name, c.region_name,
       upper(trim(segment)) AS segment, CAST(credit_balance AS DECIMAL(12,2)) AS credit_balance
FROM (SELECT DISTINCT ON (shopper_id, updated_at) * FROM shoppers) s
LEFT JOIN countries c ON c.country_code = upper(trim(s.country_code))
"""

BUILD_STORE_DIM_SQL = "WITH " + STAR_CTES + "SELECT * FROM store_dim"

BUILD_DATE_DIM_SQL = """
WITH b AS (SELECT CAST(min(ordered_at) AS DATE) AS a,
                  greatest(CAST(max(received_at) + INTERVAL 12 HOUR AS DATE), DATE '2015-03-12') AS b FROM receipts),
d AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT day, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(year(day) * 100 + month(day) AS INTEGER) AS yyyymm, CAST(isodow(day) AS INTEGER) AS iso_weekday,
       CAST(dayofyear(day) AS INTEGER) AS day_of_year, last_day(day) = day AS is_month_end,
       day >= DATE '2015-03-12' AS covered_by_run
FROM d
"""

INSERT_MISSING_CATEGORIES_SQL = """
SELECT category_name, category_class, description, created_at, false AS added FROM categories
UNION ALL
SELECT DISTINCT p.category_name, p.category_class, CAST(NULL AS VARCHAR), TIMESTAMP '2017-03-01 12:00:00', true
FROM products p
WHERE p.category_name IS NOT NULL AND p.category_class IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_name = p.category_name
                  AND c.category_class = p.category_class)
"""

VALIDATE_SHOPPERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM shoppers)
SELECT DISTINCT shopper_id, updated_at, rule FROM (
    SELECT shopper_id, updated_at, 'missing_name' AS rule FROM r
    WHERE shopper_name IS NULL OR trim(regexp_replace(shopper_name, '\\s', ' ', 'g')) = ''
    UNION ALL
    SELECT shopper_id, updated_at, 'unknown_country' FROM r
    WHERE country_code IS NOT NULL AND upper(trim(country_code)) NOT IN (SELECT country_code FROM countries)
    UNION ALL
    SELECT shopper_id, updated_at, 'unknown_segment' FROM r
    WHERE segment IS NOT NULL AND upper(trim(segment)) NOT IN ('RETAIL', 'TRADE', 'WHOLESALE', 'STAFF'))
"""

VALIDATE_PRODUCTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM products)
SELECT DISTINCT product_id, rule FROM (
    SELECT product_id, 'missing_price' AS rule FROM r WHERE list_price IS NULL
    UNION ALL SELECT product_id, 'non_positive_price' FROM r WHERE list_price <= 0
    UNION ALL SELECT product_id, 'missing_category' FROM r WHERE category_name IS NULL OR category_class IS NULL
    UNION ALL SELECT product_id, 'unknown_category' FROM r
      WHERE category_name IS NOT NULL AND category_class IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM categories c WHERE c.category_name = r.category_name AND c.category_class = r.category_class)
    UNION ALL SELECT product_id, 'conflicting_rows' FROM r GROUP BY product_id HAVING count(*) > 1)
"""

VALIDATE_RECEIPTS_SQL = """
SELECT DISTINCT receipt_id, problem FROM (
    SELECT receipt_id, 'unknown_store' AS problem FROM receipts WHERE store_id NOT IN (SELECT store_id FROM stores)
       OR store_id IS NULL
    UNION ALL SELECT receipt_id, 'unknown_shopper' FROM receipts
      WHERE shopper_id IS NOT NULL AND shopper_id NOT IN (SELECT shopper_id FROM shoppers WHERE shopper_id IS NOT NULL)
    UNION ALL SELECT receipt_id, 'received_before_order' FROM receipts WHERE received_at < ordered_at
    UNION ALL SELECT receipt_id, 'changing_header' FROM receipts GROUP BY receipt_id
      HAVING count(DISTINCT (shopper_id, store_id, ordered_at)) > 1
    UNION ALL SELECT receipt_id, 'no_lines' FROM receipts
      WHERE receipt_id NOT IN (SELECT receipt_id FROM receipt_lines WHERE receipt_id IS NOT NULL))
"""

VALIDATE_RECEIPT_LINES_SQL = """
WITH r AS (SELECT DISTINCT * FROM receipt_lines)
SELECT DISTINCT receipt_id, line_no, problem FROM (
    SELECT receipt_id, line_no, 'missing_quantity' AS problem FROM r WHERE quantity IS NULL
    UNION ALL SELECT receipt_id, line_no, 'missing_price' FROM r WHERE unit_price IS NULL
    UNION ALL SELECT receipt_id, line_no, 'bad_discount' FROM r WHERE discount < 0 OR discount > 1
    UNION ALL SELECT receipt_id, line_no, 'unknown_product' FROM r
      WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
    UNION ALL SELECT receipt_id, line_no, 'no_receipt' FROM r
      WHERE receipt_id NOT IN (SELECT receipt_id FROM receipts WHERE receipt_id IS NOT NULL)
    UNION ALL SELECT receipt_id, line_no, 'conflicting_rows' FROM r GROUP BY receipt_id, line_no HAVING count(*) > 1)
"""

DISTINCT_RECEIPT_LINES_SQL = """
SELECT receipt_id, line_no, any_value(product_id) AS product_id, any_value(quantity) AS quantity,
       any_value(unit_price) AS unit_price, any_value(discount) AS discount, any_value(tax_rate) AS tax_rate,
       any_value(promo_codes) AS promo_codes, count(*) AS copies
FROM receipt_lines GROUP BY receipt_id, line_no
"""

WAITING_LINES_SQL = """
WITH l AS (SELECT DISTINCT ON (receipt_id, line_no) * FROM receipt_lines
           WHERE receipt_id NOT IN (SELECT receipt_id FROM receipts))
SELECT receipt_id, count(*) AS lines, count(DISTINCT product_id) AS products,
       CAST(sum(CAST(quantity AS DECIMAL(12,3)) * CAST(unit_price AS DECIMAL(12,2))) AS DECIMAL(18,4)) AS gross_amount
FROM l GROUP BY receipt_id
"""

SOURCE_DUPLICATE_REPORT_SQL = """
SELECT 'shoppers' AS table_name, (SELECT count(*) FROM shoppers) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers)) AS distinct_rows,
       (SELECT count(DISTINCT shopper_id) FROM shoppers) AS distinct_keys
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM (SELECT DISTINCT * FROM products)),
       (SELECT count(DISTINCT product_id) FROM products)
UNION ALL SELECT 'receipts', (SELECT count(*) FROM receipts), (SELECT count(*) FROM (SELECT DISTINCT * FROM receipts)),
       (SELECT count(DISTINCT receipt_id) FROM receipts)
UNION ALL SELECT 'receipt_lines', (SELECT count(*) FROM receipt_lines),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM receipt_lines)),
       (SELECT count(*) FROM (SELECT DISTINCT receipt_id, line_no FROM receipt_lines))
"""

SHOPPERS_SHARING_EMAIL_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY updated_at DESC) AS rn
                            FROM shoppers) WHERE rn = 1)
SELECT lower(trim(email)) AS email_key, list_sort(list(shopper_id)) AS shopper_ids, count(*) AS shoppers
FROM cur WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

PRICE_DEVIATION_LINES_SQL = """
WITH l AS (SELECT DISTINCT ON (receipt_id, line_no) receipt_id, line_no, product_id, unit_price FROM receipt_lines),
p AS (SELECT DISTINCT ON (product_id) product_id, list_price FROM products)
SELECT receipt_id, line_no, product_id, CAST(unit_price AS DECIMAL(12,2)) AS unit_price,
       CAST(list_price AS DECIMAL(12,2)) AS list_price,
       CAST(CAST(unit_price AS DECIMAL(12,2)) - CAST(list_price AS DECIMAL(12,2)) AS DOUBLE) AS delta,
       CASE WHEN CAST(list_price AS DECIMAL(12,2)) <> 0
            THEN CAST(CAST(unit_price AS DECIMAL(12,2)) AS DOUBLE) / CAST(CAST(list_price AS DECIMAL(12,2)) AS DOUBLE) END
       AS ratio
FROM l JOIN p USING (product_id)
WHERE unit_price IS NOT NULL AND list_price IS NOT NULL
  AND CAST(unit_price AS DECIMAL(12,2)) <> CAST(list_price AS DECIMAL(12,2))
"""

FACT_AFTER_ALL_RUNS_SQL = _with("""
, fc AS (SELECT shopper_id, greatest(CAST(min(updated_at) + INTERVAL 12 HOUR AS DATE), DATE '2015-03-12') AS cr
         FROM shoppers GROUP BY 1),
fp AS (SELECT product_id, greatest(CAST(min(updated_at) + INTERVAL 12 HOUR AS DATE), DATE '2015-03-12') AS pr
       FROM products GROUP BY 1),
last AS (SELECT greatest(CAST(max(received_at) + INTERVAL 12 HOUR AS DATE), DATE '2015-03-12') AS e FROM receipts),
runs AS (SELECT c.receipt_id, c.line_no,
                greatest(greatest(CAST(c.first_received_at + INTERVAL 12 HOUR AS DATE), DATE '2015-03-12'),
                         COALESCE(fc.cr, DATE '2015-03-12'), fp.pr) AS load_run
         FROM classified c LEFT JOIN fc ON fc.shopper_id = c.shopper_id LEFT JOIN fp ON fp.product_id = c.product_id
         WHERE c.reason IS NULL)
SELECT f.* REPLACE (r.load_run AS load_date)
FROM sales_fact f JOIN runs r USING (receipt_id, line_no), last WHERE r.load_run <= last.e
""")

SALES_WITH_CUSTOMER_AT_SALE_SQL = _with("""
, v AS (SELECT DISTINCT ON (shopper_id, updated_at) shopper_id, updated_at, upper(trim(segment)) AS seg, city,
               upper(trim(country_code)) AS cc FROM shoppers),
m AS (SELECT h.receipt_id, arg_max(v.seg, v.updated_at) AS seg, arg_max(v.city, v.updated_at) AS city,
             arg_max(v.cc, v.updated_at) AS cc, max(v.updated_at) AS at
      FROM header h JOIN v ON v.shopper_id = h.shopper_id AND v.updated_at <= h.ordered_at GROUP BY h.receipt_id),
mm AS (SELECT m.receipt_id, v.seg, v.city, v.cc FROM m JOIN header h USING (receipt_id)
       JOIN v ON v.shopper_id = h.shopper_id AND v.updated_at = m.at)
SELECT f.receipt_id, f.line_no, f.customer_id, h.ordered_at, mm.seg AS segment_at_sale, mm.city AS city_at_sale,
       mm.cc AS country_code_at_sale, mm.receipt_id IS NOT NULL AS matched
FROM sales_fact f JOIN header h USING (receipt_id) LEFT JOIN mm USING (receipt_id)
""")

STREAM_STORE_DAILY_TOTALS_SQL = _with("""
SELECT store_id, order_date, count(DISTINCT receipt_id) AS receipts, count(*) AS lines,
       CAST(sum(net_amount) AS DECIMAL(28,4)) AS net_amount
FROM sales_fact GROUP BY ALL
""")

STREAM_DEDUPE_RECEIPTS_SQL = """
SELECT receipt_id, shopper_id, store_id, channel, status, payment_method, ordered_at, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY received_at) AS rn FROM receipts) WHERE rn = 1
"""

PRODUCT_PAIRS_IN_BASKETS_SQL = _with("""
, items AS (SELECT DISTINCT receipt_id, product_id FROM sales_fact WHERE quantity > 0),
n AS (SELECT count(DISTINCT receipt_id) AS n FROM items),
s AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
          FROM items a JOIN items b ON a.receipt_id = b.receipt_id AND a.product_id < b.product_id
          GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT product_a, product_b, together, CAST(together AS DOUBLE) / n AS support,
       CAST(together AS DOUBLE) / sa.baskets AS confidence_a_to_b,
       (CAST(together AS DOUBLE) / n) / ((CAST(sa.baskets AS DOUBLE) / n) * (CAST(sb.baskets AS DOUBLE) / n)) AS lift
FROM pairs JOIN s sa ON sa.product_id = product_a JOIN s sb ON sb.product_id = product_b, n
""")

REJECT_AGING_SQL = _with("""
, fc AS (SELECT shopper_id, greatest(CAST(min(updated_at) + INTERVAL 12 HOUR AS DATE), DATE '2015-03-12') AS cr
         FROM shoppers GROUP BY 1),
fp AS (SELECT product_id, greatest(CAST(min(updated_at) + INTERVAL 12 HOUR AS DATE), DATE '2015-03-12') AS pr
       FROM products GROUP BY 1),
last AS (SELECT greatest(CAST(max(received_at) + INTERVAL 12 HOUR AS DATE), DATE '2015-03-12') AS e FROM receipts),
t AS (SELECT c.*, greatest(CAST(c.first_received_at + INTERVAL 12 HOUR AS DATE), DATE '2015-03-12') AS arrival,
             fc.cr, fp.pr, last.e
      FROM classified c LEFT JOIN fc ON fc.shopper_id = c.shopper_id LEFT JOIN fp ON fp.product_id = c.product_id, last),
w AS (SELECT *, CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL AND (shopper_id IS NULL OR cr IS NOT NULL)
                      AND pr IS NOT NULL THEN greatest(arrival, COALESCE(cr, arrival), pr) END AS load_run FROM t)
SELECT CASE WHEN shopper_id IS NOT NULL AND (cr IS NULL OR cr > e) THEN 'unknown_customer'
            WHEN pr IS NULL OR pr > e THEN 'unknown_product' ELSE 'invalid_line' END AS reason,
       CAST(e - arrival AS INTEGER) AS days_waiting, count(*) AS lines, count(DISTINCT receipt_id) AS receipts
FROM w WHERE arrival <= e AND (load_run IS NULL OR load_run > e) GROUP BY ALL
""")

STORE_WEEKDAY_PROFILE_SQL = _with("""
, d AS (SELECT store_id, order_date AS day, sum(net_amount) AS day_net FROM sales_fact GROUP BY ALL),
span AS (SELECT store_id, min(day) AS a, max(day) AS b FROM d GROUP BY store_id),
days AS (SELECT store_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
filled AS (SELECT store_id, day, COALESCE(d.day_net, 0) AS day_net FROM days LEFT JOIN d USING (store_id, day))
SELECT store_id, CAST(isodow(day) AS INTEGER) AS iso_weekday, count(*) AS days,
       count(*) FILTER (WHERE day_net <> 0) AS trading_days, avg(CAST(day_net AS DOUBLE)) AS mean_day_net
FROM filled GROUP BY ALL
""")

ALL = {
    "sales_rejects": SALES_REJECTS_SQL,
    "net_sales_by_segment_category_year": NET_SALES_BY_SEGMENT_CATEGORY_YEAR_SQL,
    "monthly_net_sales_by_store": MONTHLY_NET_SALES_BY_STORE_SQL,
    "daily_net_sales": DAILY_NET_SALES_SQL,
    "top_products_by_month": TOP_PRODUCTS_BY_MONTH_SQL,
    "top_customers_by_year": TOP_CUSTOMERS_BY_YEAR_SQL,
    "sales_cube_channel_segment": SALES_CUBE_CHANNEL_SEGMENT_SQL,
    "sales_rollup_by_geography": SALES_ROLLUP_BY_GEOGRAPHY_SQL,
    "store_rank_in_region_by_year": STORE_RANK_IN_REGION_BY_YEAR_SQL,
    "category_share_by_store": CATEGORY_SHARE_BY_STORE_SQL,
    "new_vs_returning_by_month": NEW_VS_RETURNING_BY_MONTH_SQL,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
    "median_basket_value_by_store": MEDIAN_BASKET_VALUE_BY_STORE_SQL,
    "returns_by_product_month": RETURNS_BY_PRODUCT_MONTH_SQL,
    "sales_by_weekday_hour": SALES_BY_WEEKDAY_HOUR_SQL,
    "promo_code_usage": PROMO_CODE_USAGE_SQL,
    "customer_running_net": CUSTOMER_RUNNING_NET_SQL,
    "store_month_over_month": STORE_MONTH_OVER_MONTH_SQL,
    "store_daily_moving_average": STORE_DAILY_MOVING_AVERAGE_SQL,
    "customer_purchase_gaps": CUSTOMER_PURCHASE_GAPS_SQL,
    "cohort_retention_monthly": COHORT_RETENTION_MONTHLY_SQL,
    "inactive_customers": INACTIVE_CUSTOMERS_SQL,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES_SQL,
    "fact_dimension_integrity": FACT_DIMENSION_INTEGRITY_SQL,
    "reconcile_fact_to_sources": RECONCILE_FACT_TO_SOURCES_SQL,
    "assign_load_date": ASSIGN_LOAD_DATE_SQL,
    "select_run_batch": SELECT_RUN_BATCH_SQL,
    "daily_batch_sizes": DAILY_BATCH_SIZES_SQL,
    "arrival_lag_histogram": ARRIVAL_LAG_HISTOGRAM_SQL,
    "current_shopper_versions": CURRENT_SHOPPER_VERSIONS_SQL,
    "customer_dim_as_of": CUSTOMER_DIM_AS_OF_SQL,
    "customer_dim_history": CUSTOMER_DIM_HISTORY_SQL,
    "build_store_dim": BUILD_STORE_DIM_SQL,
    "build_date_dim": BUILD_DATE_DIM_SQL,
    "insert_missing_categories": INSERT_MISSING_CATEGORIES_SQL,
    "validate_shoppers": VALIDATE_SHOPPERS_SQL,
    "validate_products": VALIDATE_PRODUCTS_SQL,
    "validate_receipts": VALIDATE_RECEIPTS_SQL,
    "validate_receipt_lines": VALIDATE_RECEIPT_LINES_SQL,
    "distinct_receipt_lines": DISTINCT_RECEIPT_LINES_SQL,
    "waiting_lines": WAITING_LINES_SQL,
    "source_duplicate_report": SOURCE_DUPLICATE_REPORT_SQL,
    "shoppers_sharing_email": SHOPPERS_SHARING_EMAIL_SQL,
    "price_deviation_lines": PRICE_DEVIATION_LINES_SQL,
    "sales_with_customer_at_sale": SALES_WITH_CUSTOMER_AT_SALE_SQL,
    "product_pairs_in_baskets": PRODUCT_PAIRS_IN_BASKETS_SQL,
    "store_weekday_profile": STORE_WEEKDAY_PROFILE_SQL,
    "monthly_tax_return": _with(", " + MONTHLY_TAX_RETURN_SQL),
    "missing_store_days": MISSING_STORE_DAYS_SQL,
    "load_sales_with_placeholders": _with(PLACEHOLDER_SQL),
}
