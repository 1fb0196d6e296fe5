"""The results of the storage queries, stated in DuckDB SQL. The tests compare the two."""

from adweave.plans.sql import BEFORE_FIRST_RUN, CAMPAIGNS, stamped

FULL_LOAD = stamped(CAMPAIGNS.keyed())

MERGE_UPSERT = f"""
WITH existing AS ({stamped(CAMPAIGNS.keyed(BEFORE_FIRST_RUN), "run-1", "2024-04-01")}),
     incoming AS ({stamped(CAMPAIGNS.keyed(f"NOT {BEFORE_FIRST_RUN}"), "run-2")})
SELECT * FROM ({CAMPAIGNS.improved("existing", "incoming")})
"""

WRITE_PARTITIONED = f"""
SELECT 'date=' || coalesce(date::VARCHAR, '__HIVE_DEFAULT_PARTITION__') AS folder, date, count(*) AS row_count,
       coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros
FROM ({FULL_LOAD}) GROUP BY date
"""

WRITE_CLUSTERED = f"""
SELECT date, count(*) AS row_count, min(campaign_id) AS first_campaign_id, max(campaign_id) AS last_campaign_id,
       0::BIGINT AS unordered_rows
FROM ({FULL_LOAD}) GROUP BY date
"""
