"""The results of the exact product queries, stated in DuckDB SQL. The tests compare the two."""

from adweave.plans.sql import IDENTIFIED_PRODUCTS

PRODUCT_DIMENSION = f"""
SELECT brand, store, product_item_id,
       first(product_title ORDER BY date DESC, product_title DESC) FILTER (product_title <> '') AS current_title,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS active_days,
       count(DISTINCT campaign_id) AS campaign_count, count(DISTINCT nullif(product_title, '')) AS title_count
FROM ({IDENTIFIED_PRODUCTS}) GROUP BY ALL
"""

PRODUCT_STORE_GAPS = f"""
WITH products AS ({IDENTIFIED_PRODUCTS}),
converting AS (
    SELECT brand, product_item_id, count(DISTINCT store) AS converting_stores, sum(conversions) AS conversions_elsewhere
    FROM products WHERE conversions > 0 GROUP BY ALL)
SELECT brand, product_item_id, store, converting_stores, conversions_elsewhere
FROM converting JOIN (SELECT DISTINCT brand, store FROM products) USING (brand)
ANTI JOIN products USING (brand, product_item_id, store)
"""

PRODUCT_LAUNCH_COHORTS = f"""
WITH shown AS (
    SELECT *, date_trunc('week', min(date) OVER (PARTITION BY brand, product_item_id))::DATE AS cohort_week
    FROM ({IDENTIFIED_PRODUCTS}) WHERE impressions > 0),
sizes AS (SELECT brand, cohort_week, count(DISTINCT product_item_id) AS cohort_size FROM shown GROUP BY ALL)
SELECT brand, cohort_week, ((date - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT product_item_id) AS active_products, active_products / cohort_size AS retention,
       coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(conversions), 0) AS conversions
FROM shown JOIN sizes USING (brand, cohort_week)
GROUP BY brand, cohort_week, weeks_since, cohort_size
"""

TOP_PRODUCTS = f"""
SELECT brand, store, currency_code, month, (row_number() OVER by_value)::INT AS product_rank, product_item_id,
       value_cents, clicks, cost_micros
FROM (
    SELECT brand, store, currency_code, date_trunc('month', date)::DATE AS month, product_item_id,
           coalesce(sum(round(conversions_value * 100)::BIGINT), 0)::BIGINT AS value_cents,
           coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros
    FROM ({IDENTIFIED_PRODUCTS}) GROUP BY ALL)
WINDOW by_value AS (PARTITION BY brand, store, currency_code, month ORDER BY value_cents DESC, product_item_id)
QUALIFY product_rank <= 10
"""

PRODUCT_SPEND_CONCENTRATION = f"""
SELECT *, row_number() OVER by_cost AS spend_rank, cost_micros / sum(cost_micros) OVER account AS spend_share,
       sum(cost_micros) OVER by_cost / sum(cost_micros) OVER account AS cumulative_share
FROM (
    SELECT brand, store, currency_code, product_item_id, sum(cost_micros)::BIGINT AS cost_micros
    FROM ({IDENTIFIED_PRODUCTS}) GROUP BY ALL)
WHERE cost_micros > 0
WINDOW account AS (PARTITION BY brand, store, currency_code),
       by_cost AS (PARTITION BY brand, store, currency_code ORDER BY cost_micros DESC, product_item_id)
"""

WASTED_PRODUCT_SPEND = f"""
SELECT brand, store, currency_code, product_item_id, last_conversion_date, count(DISTINCT date) AS idle_days,
       coalesce(sum(clicks), 0)::BIGINT AS idle_clicks, sum(cost_micros)::BIGINT AS idle_cost_micros
FROM (
    SELECT *, max(date) FILTER (conversions > 0) OVER (PARTITION BY brand, store, currency_code, product_item_id)
                  AS last_conversion_date
    FROM ({IDENTIFIED_PRODUCTS}))
WHERE last_conversion_date IS NULL OR date > last_conversion_date
GROUP BY ALL HAVING sum(cost_micros) > 0
"""

CAMPAIGN_PRODUCT_OVERLAP = f"""
WITH product_days AS (
    SELECT *, count(*) OVER (PARTITION BY brand, store, campaign_id) AS size
    FROM (SELECT DISTINCT brand, store, campaign_id, product_item_id, date FROM ({IDENTIFIED_PRODUCTS})))
SELECT brand, store, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_product_days,
       count(DISTINCT product_item_id) AS shared_products, count(*) / (max(a.size) + max(b.size) - count(*)) AS overlap
FROM product_days a JOIN product_days b USING (brand, store, product_item_id, date)
WHERE a.campaign_id < b.campaign_id
GROUP BY ALL
"""

PRODUCT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE listings AS (
    SELECT DISTINCT brand, product_item_id AS id, nullif(product_title, '') AS title,
           translate(product_item_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM ({IDENTIFIED_PRODUCTS})),
links AS (
    SELECT brand, a.id, b.id AS other FROM listings a JOIN listings b USING (brand, title)
    UNION
    SELECT brand, a.id, b.id FROM listings a JOIN listings b USING (brand, folded)),
reached(brand, id, other) AS (
    FROM links
    UNION
    SELECT r.brand, r.id, l.other FROM reached r JOIN links l ON l.brand = r.brand AND l.id = r.other)
SELECT brand, id AS product_item_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
"""
