"""The results of the source queries, stated in DuckDB SQL. The tests compare the two."""


def sources_sql(catalog: str, pattern: str) -> str:
    """The tables of a catalog's raw schema that match a pattern, with brand and store."""
    return f"""
    SELECT source_table, table_name,
           split_part(table_name, '_', 1) AS brand, split_part(table_name, '_', 2) AS store
    FROM source_catalog
    WHERE table_catalog = '{catalog}' AND table_schema = 'raw' AND lower(table_name) LIKE '{pattern}'
    """


CAMPAIGN_SOURCES = sources_sql("lake", "%adfeed%campaign")
SHOPPING_SOURCES = sources_sql("lake", "%adfeed%shopping_performance_view")
CAMPAIGN_JSON_SOURCES = sources_sql("vault", "%adfeed%campaign")
SHOPPING_JSON_SOURCES = sources_sql("vault", "%adfeed%shopping_performance_view")

SCAN_MATCHING_TABLES = f"""
SELECT source_table, lower(source_table) AS source_table_lower, 'campaign' AS report, brand, store,
       (SELECT count(*) FROM campaign_raw r WHERE r.source_table = s.source_table) AS row_count
FROM ({CAMPAIGN_SOURCES}) s
UNION ALL
SELECT source_table, lower(source_table), 'shopping', brand, store,
       (SELECT count(*) FROM shopping_raw r WHERE r.source_table = s.source_table)
FROM ({SHOPPING_SOURCES}) s
"""

CONSOLIDATE_SOURCES = f"""
SELECT source_table, brand, store, _loader_user_id, _loader_batch_runtime, _loader_batch_id, landed_at
FROM shopping_raw JOIN ({SHOPPING_SOURCES}) USING (source_table)
"""

TAG_BRAND = f"""
SELECT source_table, brand, _loader_batch_runtime, _loader_batch_id
FROM campaign_raw JOIN ({CAMPAIGN_SOURCES}) USING (source_table)
"""

TAG_STORE = f"""
SELECT source_table, 'House' AS brand, store, _loader_batch_runtime, _loader_batch_id
FROM campaign_raw JOIN ({CAMPAIGN_SOURCES}) USING (source_table)
"""
