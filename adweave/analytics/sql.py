"""The results of the exact performance reports, stated in DuckDB SQL. The tests compare the two."""

from adweave.currency.sql import USD_RATES
from adweave.plans.sql import CAMPAIGN_CURRENT, SHOPPING_CURRENT, same

BRAND_STORE_DAILY_PERFORMANCE = f"""
SELECT *, clicks / nullif(impressions, 0) AS ctr, cost / nullif(clicks, 0) AS cpc,
       conversions_value / nullif(cost, 0) AS roas
FROM (
    SELECT date, brand, store, CASE WHEN rate IS NULL THEN currency_code ELSE 'USD' END AS report_currency,
           count(*) AS campaign_count, coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(conversions), 0) AS conversions,
           coalesce(sum(cost_micros / 1e6 / coalesce(rate, 1)), 0) AS cost,
           coalesce(sum(conversions_value / coalesce(rate, 1)), 0) AS conversions_value
    FROM ({CAMPAIGN_CURRENT}) LEFT JOIN ({USD_RATES}) USING (date, currency_code)
    GROUP BY ALL)
"""

SPEND_ROLLUP = f"""
SELECT month, currency_code, (3 - grouping(brand) - grouping(store) - grouping(channel_type))::INT AS depth,
       brand, store, channel_type, count(DISTINCT campaign_id) AS campaign_count,
       coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros, coalesce(sum(conversions_value), 0) AS conversions_value
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM ({CAMPAIGN_CURRENT}))
GROUP BY month, currency_code, ROLLUP (brand, store, channel_type)
"""

CAMPAIGN_ROLLING_PERFORMANCE = f"""
WITH days AS ({CAMPAIGN_CURRENT})
SELECT d.date, d.campaign_id, d.currency_code,
       coalesce(sum(e.cost_micros) FILTER (d.date - e.date < 7), 0)::BIGINT AS cost_micros_7d,
       coalesce(sum(e.cost_micros) FILTER (d.date - e.date < 28), 0)::BIGINT AS cost_micros_28d,
       coalesce(sum(e.cost_micros) FILTER (last_day(e.date) = last_day(d.date)), 0)::BIGINT AS cost_micros_mtd,
       coalesce(sum(e.conversions_value) FILTER (d.date - e.date < 28), 0)
           / (nullif(cost_micros_28d, 0) / 1e6) AS roas_28d
FROM days d JOIN days e ON {same("campaign_id, currency_code", "d", "e")} AND d.date - e.date BETWEEN 0 AND 30
GROUP BY d.date, d.campaign_id, d.currency_code
"""

AD_GROUP_WEEKLY_CHANGE = f"""
WITH weeks AS (
    SELECT campaign_id, ad_group_id, currency_code, date_trunc('week', date)::DATE AS week_start,
           coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros
    FROM ({SHOPPING_CURRENT}) GROUP BY ALL)
SELECT w.*, p.clicks AS previous_clicks, p.cost_micros AS previous_cost_micros,
       (w.cost_micros - p.cost_micros) / nullif(p.cost_micros, 0) AS cost_change,
       w.cost_micros / nullif(sum(w.cost_micros) OVER (PARTITION BY w.campaign_id, w.currency_code, w.week_start), 0)
           AS campaign_share
FROM weeks w
LEFT JOIN weeks p ON {same("campaign_id, ad_group_id, currency_code", "w", "p")} AND p.week_start = w.week_start - 7
"""

SPEND_ANOMALIES = f"""
WITH costs AS (
    SELECT date, campaign_id, cost_micros, median(cost_micros::DOUBLE) OVER (PARTITION BY campaign_id) AS median_cost
    FROM ({CAMPAIGN_CURRENT}) WHERE cost_micros IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY campaign_id) >= 14)
SELECT *, (cost_micros - median_cost) / nullif(median_deviation, 0) AS score
FROM (SELECT *, median(abs(cost_micros - median_cost)) OVER (PARTITION BY campaign_id) AS median_deviation FROM costs)
WHERE abs(score) > 5
"""
