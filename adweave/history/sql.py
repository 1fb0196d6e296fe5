"""The results of the load history queries, stated in DuckDB SQL. The tests compare the two."""

from adweave.plans.sql import (
    CAMPAIGN_VERSIONS,
    FLAT_CAMPAIGNS,
    latest_campaign_fetches_sql,
    same,
)

METRIC_RESTATEMENTS = f"""
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY date, campaign_id ORDER BY _loader_batch_runtime) AS position
    FROM ({CAMPAIGN_VERSIONS}))
SELECT n.date, n.campaign_id, n._loader_batch_runtime AS runtime, o._loader_batch_runtime AS previous_runtime,
       n.clicks - o.clicks AS clicks_delta, n.impressions - o.impressions AS impressions_delta,
       n.cost_micros - o.cost_micros AS cost_micros_delta, n.conversions - o.conversions AS conversions_delta,
       n.conversions_value - o.conversions_value AS conversions_value_delta
FROM versions n JOIN versions o ON o.date = n.date AND o.campaign_id = n.campaign_id AND o.position = n.position - 1
WHERE NOT ({same("clicks, impressions, cost_micros, conversions, conversions_value", "n", "o")})
"""

CONVERSION_LAG_CURVE = f"""
WITH versions AS ({CAMPAIGN_VERSIONS}),
finals AS (
    FROM versions QUALIFY _loader_batch_runtime = max(_loader_batch_runtime) OVER (PARTITION BY date, campaign_id))
SELECT v.channel_type, (make_timestamp(v._loader_batch_runtime * 1000)::DATE - date)::INT AS age_days,
       count(*) AS version_count, sum(v.conversions) AS reported_conversions, sum(f.conversions) AS final_conversions,
       sum(v.conversions) / nullif(sum(f.conversions), 0) AS completeness
FROM versions v JOIN finals f USING (date, campaign_id)
WHERE v._loader_batch_runtime < f._loader_batch_runtime AND v.conversions IS NOT NULL AND f.conversions IS NOT NULL
GROUP BY ALL
"""

CAMPAIGN_AS_OF_SNAPSHOTS = "UNION ALL".join(f"""
    SELECT DATE '{day}' AS as_of, brand, store, currency_code, date_trunc('month', date)::DATE AS month,
           count(*) AS row_count, coalesce(sum(clicks), 0)::BIGINT AS clicks,
           coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros, coalesce(sum(conversions), 0) AS conversions
    FROM ({latest_campaign_fetches_sql(where=f"landed_at < TIMESTAMP '{day}'")}) GROUP BY ALL
    """ for day in ("2024-02-01", "2024-03-01", "2024-04-01", "2024-05-01"))

CAMPAIGN_NAME_HISTORY = f"""
WITH loads AS (
    SELECT campaign_id, _loader_batch_runtime AS valid_from, max(campaign_name) AS campaign_name
    FROM ({FLAT_CAMPAIGNS})
    WHERE campaign_id <> 0 AND campaign_name IS NOT NULL AND _loader_batch_runtime IS NOT NULL
    GROUP BY ALL),
renames AS (
    FROM loads
    QUALIFY campaign_name IS DISTINCT FROM lag(campaign_name) OVER (PARTITION BY campaign_id ORDER BY valid_from))
SELECT campaign_id, (row_number() OVER in_order)::INT AS name_version, campaign_name, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM renames WINDOW in_order AS (PARTITION BY campaign_id ORDER BY valid_from)
"""
