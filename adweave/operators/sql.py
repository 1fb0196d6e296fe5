"""The results of the single-step queries, stated in DuckDB SQL. The tests compare the two."""

from adweave.functions.countries import COUNTRIES
from adweave.plans.sql import (
    BEFORE_FIRST_RUN,
    CAMPAIGN_CURRENT,
    CAMPAIGN_KEY,
    FLAT_CAMPAIGNS,
    FLAT_JSON_CAMPAIGNS,
    FLAT_PRODUCTS,
    SHOPPING_KEY,
    SHOPPING_RECORDS,
    SHOPPING_REPORT,
    json_elements,
    stamped,
    unnest_sql,
)
from adweave.sources.sql import CAMPAIGN_SOURCES

_CAMPAIGN_FIELDS = """
    currency_code, campaign_name, campaign_id, campaign_advertising_channel_type, campaign_advertising_channel_sub_type,
    clicks, conversions, cost_micros, conversions_value, impressions, date
"""

UNNEST_OUTER = f"""
SELECT source_table, _loader_batch_runtime, metrics.* FROM ({unnest_sql("FROM campaign_raw", ("metrics",))})
"""

UNNEST_JSON = f"""
SELECT source_table, loader_batch_runtime, segment ->> 'date' AS date,
       segment ->> 'product_item_id' AS product_item_id, segment ->> 'product_title' AS product_title
FROM (SELECT *, unnest({json_elements("segments")}) AS segment FROM shopping_raw_json)
"""

UNNEST_SIBLINGS = f"""
SELECT source_table, customer.resource_name AS customer_resource_name, segments.date, ad_group.id AS ad_group_id,
       campaign.id AS campaign_id, segments.product_item_id, segments.product_title, metrics.clicks,
       _loader_batch_runtime
FROM ({unnest_sql("FROM shopping_raw", SHOPPING_RECORDS)})
"""

_TYPED_CAMPAIGNS = f"""
SELECT *, campaign.url_custom_parameters AS tracking FROM ({unnest_sql("FROM campaign_raw", ("campaign",))})
"""

UNNEST_CHILD_OUTER = f"""
SELECT source_table, _loader_batch_runtime, campaign.id AS campaign_id,
       tracking.key AS parameter_key, tracking.value AS parameter_value
FROM ({unnest_sql(_TYPED_CAMPAIGNS, ("tracking",))})
"""

UNNEST_CHILD_JSON = f"""
SELECT source_table, loader_batch_runtime, record ->> 'id' AS campaign_id,
       tracking ->> 'key' AS parameter_key, tracking ->> 'value' AS parameter_value
FROM (
    SELECT *, unnest({json_elements("(record ->> 'url_custom_parameters')")}) AS tracking
    FROM (SELECT *, unnest({json_elements("campaign")}) AS record FROM campaign_raw_json))
"""

PROJECT_STRUCT_FIELDS = (
    f"SELECT source_table, {_CAMPAIGN_FIELDS} FROM ({FLAT_CAMPAIGNS})"
)

PROJECT_JSON_FIELDS = (
    f"SELECT source_table, {_CAMPAIGN_FIELDS} FROM ({FLAT_JSON_CAMPAIGNS})"
)

DEFAULT_NULL_KEYS = f"""
SELECT * REPLACE (coalesce(product_item_id, '') AS product_item_id, coalesce(product_title, '') AS product_title)
FROM (SELECT {SHOPPING_KEY}, _loader_batch_runtime FROM ({FLAT_PRODUCTS}))
"""

NORMALIZE_LOAD_METADATA = """
SELECT source_table, loader_user_id AS _loader_user_id, loader_batch_runtime AS _loader_batch_runtime,
       loader_batch_id AS _loader_batch_id
FROM campaign_raw_json
"""

ADD_AUDIT_COLUMNS = stamped(
    f"SELECT {CAMPAIGN_KEY}, _loader_batch_runtime FROM ({FLAT_CAMPAIGNS})"
)

EXCLUDE_COLUMNS = f"SELECT brand, store, {_CAMPAIGN_FIELDS} FROM ({FLAT_CAMPAIGNS})"

INCREMENTAL_CUTOFF = f"""
SELECT max(_loader_batch_runtime) AS newest_runtime, coalesce(newest_runtime - 30 * 86400000::BIGINT, 0) AS cutoff
FROM ({FLAT_CAMPAIGNS}) WHERE {BEFORE_FIRST_RUN}
"""

LOOKBACK_FILTER = f"""
SELECT source_table, _loader_batch_runtime, _loader_batch_id, landed_at
FROM campaign_raw SEMI JOIN ({CAMPAIGN_SOURCES}) USING (source_table)
WHERE _loader_batch_runtime >= (SELECT cutoff FROM ({INCREMENTAL_CUTOFF}))
"""

RANK_VERSIONS = f"""
SELECT source_table, {CAMPAIGN_KEY}, clicks, conversions, cost_micros, conversions_value, impressions,
       _loader_batch_runtime, (dense_rank() OVER versions)::INT AS version_rank
FROM ({FLAT_CAMPAIGNS})
WINDOW versions AS (PARTITION BY source_table, {CAMPAIGN_KEY} ORDER BY _loader_batch_runtime DESC NULLS LAST)
"""

KEEP_LATEST = f"""
SELECT source_table, {CAMPAIGN_KEY}, clicks, impressions, cost_micros, conversions, conversions_value,
       _loader_batch_runtime
FROM ({RANK_VERSIONS}) WHERE version_rank = 1
"""

FX_RATE_JOIN = f"""
SELECT source_table, f.date, campaign_id, currency_code, cost_micros, from_currency_code, value
FROM ({FLAT_CAMPAIGNS}) f LEFT JOIN exchange_rates x ON x.date = f.date AND x.to_currency_code = f.currency_code
"""

FX_RATE_FALLBACK = f"""
SELECT * EXCLUDE (from_currency_code, value), coalesce(value, 1) AS exchange_currency_rate,
       coalesce(from_currency_code, currency_code) AS exchange_currency_code
FROM ({FX_RATE_JOIN})
"""

FX_DISABLED = f"""
SELECT source_table, date, campaign_id, currency_code, cost_micros,
       1::DOUBLE AS exchange_currency_rate, NULL::VARCHAR AS exchange_currency_code
FROM ({FLAT_CAMPAIGNS})
"""

CONVERT_AMOUNTS = f"""
SELECT brand, store, date, campaign_id, ad_group_id, product_item_id, currency_code, exchange_currency_code,
       exchange_currency_rate, cost_micros, conversions_value,
       cost_micros / 1e6 / nullif(exchange_currency_rate, 0) AS converted_cost,
       conversions_value / nullif(exchange_currency_rate, 0) AS converted_value
FROM ({SHOPPING_REPORT})
"""

TO_REPORT_DATE = rf"""
SELECT source_table, segment ->> 'date' AS date_text,
       TRY_CAST(regexp_extract(date_text, '^\d\d\d\d-\d\d-\d\d$') AS DATE) AS report_date,
       landed_at::DATE AS landed_date
FROM (SELECT *, unnest({json_elements("segments")}) AS segment FROM campaign_raw_json)
"""

EPOCH_MILLIS_TO_TIMESTAMP = """
SELECT source_table, _loader_batch_id, _loader_batch_runtime,
       CASE WHEN _loader_batch_runtime >= epoch_ms(TIMESTAMP '0001-01-01')
             AND _loader_batch_runtime < epoch_ms(TIMESTAMP '10000-01-01')
            THEN make_timestamp(_loader_batch_runtime * 1000) END AS loaded_at,
       loaded_at::DATE AS load_date
FROM shopping_raw
"""

DATETIME_ADD = """
SELECT source_table, _loader_batch_id, landed_at,
       landed_at + INTERVAL 90 MINUTE AS plus_90_minutes, landed_at - INTERVAL 7 HOUR AS minus_7_hours,
       landed_at - INTERVAL 30 DAY AS minus_30_days, landed_at + INTERVAL 1 MONTH AS plus_1_month
FROM campaign_raw
"""

SHIFT_TIMEZONE = f"""
SELECT source_table, segments.date, landed_at,
       CASE WHEN offset_hours BETWEEN -24 AND 24 THEN round(offset_hours * 60)::INT ELSE 0 END AS offset_minutes,
       landed_at + to_minutes(offset_minutes) AS local_landed_at
FROM ({unnest_sql("FROM shopping_raw", ("segments",))}) LEFT JOIN timezone_offsets USING (source_table)
"""

STORE_COUNTRY = f"""
WITH countries(code, country) AS (VALUES {", ".join(map(str, COUNTRIES.items()))})
SELECT date, campaign_id, store, coalesce(by_store.country, store) AS store_name,
       currency_code, coalesce(by_currency.country, currency_code) AS currency_country
FROM ({CAMPAIGN_CURRENT})
LEFT JOIN countries by_store ON by_store.code = store
LEFT JOIN countries by_currency ON by_currency.code = currency_code
"""
