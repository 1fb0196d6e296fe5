"""The results of the data quality queries, stated in DuckDB SQL. The tests compare the two."""

from adweave.plans.sql import (
    BEFORE_FIRST_RUN,
    CAMPAIGN_CURRENT,
    CAMPAIGN_RECORDS,
    CAMPAIGN_REPORT,
    CAMPAIGN_REPORT_JSON,
    CAMPAIGN_REPORT_NO_CONVERSION,
    SHOPPING_CURRENT,
    SHOPPING_KEY,
    SHOPPING_RECORDS,
    SHOPPING_REPORT,
    json_elements,
    json_fault,
)
from adweave.sources.sql import CAMPAIGN_SOURCES, SHOPPING_SOURCES

SOURCE_FRESHNESS = f"""
WITH raw AS (FROM campaign_raw SEMI JOIN ({CAMPAIGN_SOURCES}) USING (source_table)),
gaps AS (
    SELECT source_table, runtime - lag(runtime) OVER (PARTITION BY source_table ORDER BY runtime) AS gap
    FROM (SELECT DISTINCT source_table, _loader_batch_runtime AS runtime FROM raw WHERE runtime IS NOT NULL))
SELECT s.source_table, count(DISTINCT _loader_batch_runtime) AS load_count, max(_loader_batch_runtime) AS last_runtime,
       (SELECT max(_loader_batch_runtime) FROM raw) - max(_loader_batch_runtime) AS behind_ms,
       (SELECT max(gap) FROM gaps g WHERE g.source_table = s.source_table) AS longest_gap_ms,
       count(landed_at) AS row_count,
       count(*) FILTER (epoch_us(landed_at) > (_loader_batch_runtime::HUGEINT + 86400000) * 1000) AS late_rows,
       count(landed_at) - count(_loader_batch_runtime) AS no_runtime_rows
FROM ({CAMPAIGN_SOURCES}) s LEFT JOIN raw USING (source_table)
GROUP BY s.source_table
"""

LOOKBACK_COVERAGE = f"""
WITH raw AS (
    SELECT *, NOT {BEFORE_FIRST_RUN} AS is_new FROM shopping_raw SEMI JOIN ({SHOPPING_SOURCES}) USING (source_table)),
choices AS (
    SELECT *, coalesce((SELECT max(_loader_batch_runtime) FROM raw WHERE NOT is_new)
                       - lookback_days * 86400000::BIGINT, 0) AS cutoff
    FROM (SELECT source_table, unnest([7, 30, 60]) AS lookback_days FROM ({SHOPPING_SOURCES})))
SELECT source_table, lookback_days, cutoff, count(*) FILTER (_loader_batch_runtime >= cutoff) AS read_rows,
       count(*) FILTER (is_new) AS new_rows,
       count(*) FILTER (is_new AND (_loader_batch_runtime IS NULL OR _loader_batch_runtime < cutoff)) AS missed_rows
FROM choices LEFT JOIN raw USING (source_table)
GROUP BY source_table, lookback_days, cutoff
"""

CAMPAIGN_DATE_GAPS = f"""
SELECT campaign_id, date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - date - 1)::INT AS missing_days
FROM (SELECT *, lead(date) OVER (PARTITION BY campaign_id ORDER BY date) AS next_date FROM ({CAMPAIGN_CURRENT}))
WHERE next_date > date + 1
"""

NESTED_ARRAY_PROFILE = "UNION ALL".join(f"""
    SELECT source_table, '{name}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({name} IS NULL) AS null_arrays, count(*) FILTER (len({name}) = 0) AS empty_arrays,
           count(*) FILTER (len({name}) = 1) AS single_arrays, count(*) FILTER (len({name}) > 1) AS multi_arrays,
           coalesce(sum(len(list_filter({name}, lambda e: e IS NULL))), 0)::BIGINT AS null_records,
           sum({" * ".join(f"greatest(len({other}), 1)" for other in SHOPPING_RECORDS)})::BIGINT AS flat_rows
    FROM shopping_raw GROUP BY source_table
    """ for name in SHOPPING_RECORDS)

_JSON_RECORDS = "UNION ALL".join(f"""
    SELECT source_table, loader_batch_runtime, '{name}' AS column_name, unnest({json_elements(name)}) AS record
    FROM campaign_raw_json
    """ for name in CAMPAIGN_RECORDS)

JSON_SCHEMA_DRIFT = f"""
SELECT source_table, column_name, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS record_count, min(loader_batch_runtime) AS first_runtime, max(loader_batch_runtime) AS last_runtime
FROM (
    SELECT *, json_type(record, '/' || field_name) AS kind
    FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM ({_JSON_RECORDS})))
GROUP BY ALL
"""

JSON_QUARANTINE = "UNION ALL".join(f"""
    SELECT source_table, loader_batch_id, loader_batch_runtime, '{name}' AS column_name,
           {json_fault(name)} AS reason, {name} AS raw_text
    FROM shopping_raw_json WHERE reason IS NOT NULL
    """ for name in SHOPPING_RECORDS)

MERGE_KEY_CONFLICTS = f"""
SELECT {SHOPPING_KEY}, count(*) AS row_count, count(DISTINCT [_loader_batch_runtime]) AS runtime_count,
       count(DISTINCT (exchange_currency_code, exchange_currency_rate)) AS rate_count,
       count(DISTINCT (clicks, conversions, cost_micros, conversions_value, impressions)) AS metric_count
FROM ({SHOPPING_REPORT}) GROUP BY ALL HAVING count(*) > 1
"""

RENAME_DOUBLE_COUNTING = f"""
SELECT date, campaign_id, name_count, campaign_name AS current_name, reported_cost_micros,
       coalesce(cost_micros, 0) AS current_cost_micros, reported_cost_micros - current_cost_micros AS excess_cost_micros
FROM (
    SELECT date, campaign_id, count(DISTINCT campaign_name) AS name_count,
           coalesce(sum(cost_micros), 0)::BIGINT AS reported_cost_micros
    FROM ({CAMPAIGN_REPORT_NO_CONVERSION}) GROUP BY ALL
) JOIN ({CAMPAIGN_CURRENT}) USING (date, campaign_id)
WHERE name_count > 1
"""

ENCODING_RECONCILIATION = f"""
WITH both_sides AS (
    SELECT brand, store, date, coalesce(nullif(campaign_id, 0)::VARCHAR, '') AS campaign_id, clicks, impressions,
           true AS typed
    FROM ({CAMPAIGN_REPORT})
    UNION ALL
    SELECT brand, store, date, campaign_id, clicks, impressions, false FROM ({CAMPAIGN_REPORT_JSON})),
days AS (
    SELECT brand, store, date, campaign_id,
           count(*) FILTER (typed) AS typed_rows, count(*) FILTER (NOT typed) AS json_rows,
           coalesce(sum(clicks) FILTER (typed), 0)::BIGINT AS typed_clicks,
           coalesce(sum(clicks) FILTER (NOT typed), 0)::BIGINT AS json_clicks,
           coalesce(sum(impressions) FILTER (typed), 0)::BIGINT AS typed_impressions,
           coalesce(sum(impressions) FILTER (NOT typed), 0)::BIGINT AS json_impressions
    FROM (FROM both_sides QUALIFY count(DISTINCT typed) OVER (PARTITION BY brand, store) = 2)
    GROUP BY ALL)
SELECT brand, store, date, campaign_id,
       CASE WHEN json_rows = 0 THEN 'typed_only' WHEN typed_rows = 0 THEN 'json_only'
            WHEN (typed_rows, typed_clicks, typed_impressions) = (json_rows, json_clicks, json_impressions) THEN 'equal'
            ELSE 'different' END AS status,
       * EXCLUDE (brand, store, date, campaign_id)
FROM days
"""

CAMPAIGN_SHOPPING_RECONCILIATION = f"""
SELECT date, campaign_id,
       CASE WHEN product_clicks IS NULL THEN 'campaign_only' WHEN campaign_clicks IS NULL THEN 'products_only'
            WHEN campaign_clicks = product_clicks AND campaign_cost_micros = product_cost_micros THEN 'equal'
            ELSE 'different' END AS status,
       campaign_clicks, product_clicks, campaign_cost_micros, product_cost_micros,
       coalesce(campaign_cost_micros, 0) - coalesce(product_cost_micros, 0) AS unassigned_cost_micros
FROM (
    SELECT date, campaign_id, channel_type, coalesce(clicks, 0) AS campaign_clicks,
           coalesce(cost_micros, 0) AS campaign_cost_micros
    FROM ({CAMPAIGN_CURRENT})
) FULL JOIN (
    SELECT date, campaign_id, coalesce(sum(clicks), 0)::BIGINT AS product_clicks,
           coalesce(sum(cost_micros), 0)::BIGINT AS product_cost_micros
    FROM ({SHOPPING_CURRENT}) GROUP BY ALL
) USING (date, campaign_id)
WHERE product_clicks IS NOT NULL OR channel_type IN ('SHOPPING', 'PERFORMANCE_MAX')
"""
