"""The results of the report and refresh queries, stated in DuckDB SQL. The tests compare the two.

The statements take no shortcuts: a refresh builds the whole report and then picks each key's row.
"""

from dataclasses import dataclass, replace

from adweave.sources.sql import (
    CAMPAIGN_JSON_SOURCES,
    CAMPAIGN_SOURCES,
    SHOPPING_JSON_SOURCES,
    SHOPPING_SOURCES,
)

CAMPAIGN_RECORDS = ("customer", "campaign", "metrics", "segments")
SHOPPING_RECORDS = (
    "customer",
    "campaign",
    "ad_group",
    "metrics",
    "segments",
    "shopping_performance_view",
)
CAMPAIGN_KEY = "date, campaign_id, campaign_name"
SHOPPING_KEY = "customer_resource_name, date, ad_group_id, campaign_id, product_item_id, product_title"


def descending(columns: str) -> str:
    """An ORDER BY list with the greatest first and null last."""
    return ", ".join(
        f"{column.strip()} DESC NULLS LAST" for column in columns.split(",")
    )


def same(columns: str, left: str, right: str) -> str:
    """A condition that two rows agree in the columns, with nulls equal."""
    return " AND ".join(
        f"{left}.{c.strip()} IS NOT DISTINCT FROM {right}.{c.strip()}"
        for c in columns.split(",")
    )


def unnest_sql(rows: str, records: tuple[str, ...]) -> str:
    """Every combination of the typed arrays' elements, with a null for a null or empty array."""
    for name in records:
        elements = f"CASE WHEN len({name}) > 0 THEN {name} ELSE [NULL] END"
        rows = f"SELECT * REPLACE (unnest({elements}) AS {name}) FROM ({rows})"
    return rows


def json_elements(text: str) -> str:
    """The list of elements in a JSON text: those of an array, or a lone object."""
    valid = f"CAST(CASE WHEN json_valid({text}) THEN {text} END AS JSON)"
    return f"CASE json_type({valid}) WHEN 'ARRAY' THEN json_extract({valid}, '$[*]') WHEN 'OBJECT' THEN [{valid}] END"


def _extract_integer(record: str, field: str) -> str:
    value = f"TRY_CAST({record} ->> '{field}' AS DECIMAL(38, 18))"
    return f"CASE WHEN {value} % 1 = 0 THEN TRY_CAST({value} AS BIGINT) END"


def _extract_number(record: str, field: str) -> str:
    value = f"TRY_CAST({record} ->> '{field}' AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def _extract_date(record: str, field: str) -> str:
    return rf"TRY_CAST(regexp_extract({record} ->> '{field}', '^\d\d\d\d-\d\d-\d\d$') AS DATE)"


_CONVERSIONS = {
    "metrics": {
        "clicks": _extract_integer,
        "conversions": _extract_number,
        "cost_micros": _extract_number,
        "conversions_value": _extract_number,
        "impressions": _extract_integer,
    },
    "segments": {"date": _extract_date},
}


def json_fault(column: str) -> str:
    """Why a JSON column is rejected, or null."""
    checks = [
        f"((e ->> '{f}') IS NOT NULL AND {to('e', f)} IS NULL)"
        for f, to in _CONVERSIONS.get(column, {}).items()
    ]
    bad_value = (
        f"len(list_filter({json_elements(column)}, lambda e: {' OR '.join(checks)})) > 0"
        if checks
        else "false"
    )
    return f"CASE WHEN NOT json_valid({column}) THEN 'invalid_json' WHEN {bad_value} THEN 'bad_value' END"


def _unnest_json_sql(rows: str, records: tuple[str, ...]) -> str:
    rows = f"SELECT * FROM ({rows}) WHERE coalesce({', '.join(map(json_fault, records))}) IS NULL"
    for name in records:
        rows = (
            f"SELECT * REPLACE (unnest({json_elements(name)}) AS {name}) FROM ({rows})"
        )
    return rows


_TYPED_COMMON = """
       source_table, landed_at, brand, store, customer.currency_code, campaign.name AS campaign_name,
       campaign.id AS campaign_id, campaign.advertising_channel_type AS campaign_advertising_channel_type,
       campaign.advertising_channel_sub_type AS campaign_advertising_channel_sub_type,
       metrics.clicks, metrics.conversions, metrics.cost_micros, metrics.conversions_value, metrics.impressions,
       segments.date, _loader_user_id, _loader_batch_runtime, _loader_batch_id
"""

_JSON_COMMON = f"""
       source_table, landed_at, brand, store, customer ->> 'currency_code' AS currency_code,
       campaign ->> 'name' AS campaign_name, campaign ->> 'id' AS campaign_id,
       campaign ->> 'advertising_channel_type' AS campaign_advertising_channel_type,
       campaign ->> 'advertising_channel_sub_type' AS campaign_advertising_channel_sub_type,
       {", ".join(f"{to(r, f)} AS {f}" for r, fields in _CONVERSIONS.items() for f, to in fields.items())},
       loader_user_id AS _loader_user_id, loader_batch_runtime AS _loader_batch_runtime,
       loader_batch_id AS _loader_batch_id
"""

FLAT_CAMPAIGNS = f"""
SELECT {_TYPED_COMMON}
FROM ({unnest_sql(f"FROM campaign_raw JOIN ({CAMPAIGN_SOURCES}) USING (source_table)", CAMPAIGN_RECORDS)})
"""

FLAT_PRODUCTS = f"""
SELECT {_TYPED_COMMON}, customer.resource_name AS customer_resource_name,
       campaign.resource_name AS campaign_resource_name, ad_group.resource_name AS ad_group_resource_name,
       ad_group.id AS ad_group_id, ad_group.name AS ad_group_name, segments.product_item_id, segments.product_title,
       shopping_performance_view.resource_name AS shopping_performance_view_resource_name
FROM ({unnest_sql(f"FROM shopping_raw JOIN ({SHOPPING_SOURCES}) USING (source_table)", SHOPPING_RECORDS)})
"""

FLAT_JSON_CAMPAIGNS = f"""
SELECT {_JSON_COMMON}
FROM ({_unnest_json_sql(f"FROM campaign_raw_json JOIN ({CAMPAIGN_JSON_SOURCES}) USING (source_table)", CAMPAIGN_RECORDS)})
"""

_JSON_PRODUCT_FIELDS = f"""
       {_JSON_COMMON}, customer ->> 'resource_name' AS customer_resource_name,
       campaign ->> 'resource_name' AS campaign_resource_name, ad_group ->> 'resource_name' AS ad_group_resource_name,
       ad_group ->> 'id' AS ad_group_id, ad_group ->> 'name' AS ad_group_name,
       segments ->> 'product_item_id' AS product_item_id, segments ->> 'product_title' AS product_title,
       shopping_performance_view ->> 'resource_name' AS shopping_performance_view_resource_name
"""
_RAW_JSON_PRODUCTS = (
    f"FROM shopping_raw_json JOIN ({SHOPPING_JSON_SOURCES}) USING (source_table)"
)

FLAT_JSON_PRODUCTS = f"SELECT {_JSON_PRODUCT_FIELDS} FROM ({_unnest_json_sql(_RAW_JSON_PRODUCTS, SHOPPING_RECORDS)})"

_CAMPAIGN_COLUMNS = """
    brand, store, exchange_currency_rate, exchange_currency_code, currency_code, campaign_name, campaign_id,
    campaign_advertising_channel_type, campaign_advertising_channel_sub_type, clicks, conversions, cost_micros,
    conversions_value, impressions, date, _loader_user_id, _loader_batch_runtime, _loader_batch_id
"""

_SHOPPING_COLUMNS = """
    brand, store, exchange_currency_rate, exchange_currency_code, customer_resource_name, currency_code,
    campaign_resource_name, campaign_name, campaign_id, campaign_advertising_channel_type,
    campaign_advertising_channel_sub_type, ad_group_resource_name, ad_group_id, ad_group_name, clicks, conversions,
    cost_micros, conversions_value, impressions, date, product_item_id, product_title,
    shopping_performance_view_resource_name, _loader_user_id, _loader_batch_runtime, _loader_batch_id
"""

BEFORE_FIRST_RUN = "landed_at < TIMESTAMP '2024-04-01'"


def stamped(rows: str, run_id: str = "manual", day: str = "2024-06-01") -> str:
    """The rows with audit columns."""
    return f"SELECT *, TIMESTAMP '{day}' AS _last_updated, '{run_id}' AS _run_id FROM ({rows})"


def cutoff_sql(stored: str, lookback_days: int = 30) -> str:
    """The runtime from which a refresh of a stored table reads."""
    return f"(SELECT coalesce(max(_loader_batch_runtime) - {lookback_days * 86_400_000}, 0) FROM {stored})"


@dataclass(frozen=True)
class ReportSql:
    """Statements for one report, given its flat rows, output columns, key and null defaults."""

    flat: str
    columns: str
    key: str
    defaults: str = ""

    def rows(self, where: str = "true", rates: str = "exchange_rates") -> str:
        """Each source's newest rows among the flat rows that meet a condition, with their rates."""
        return f"""
        SELECT {self.columns} FROM (
            SELECT n.*, coalesce(x.value, 1) AS exchange_currency_rate,
                   coalesce(x.from_currency_code, n.currency_code) AS exchange_currency_code
            FROM (
                SELECT * {self.defaults and f"REPLACE ({self.defaults})"} FROM (
                    SELECT * FROM ({self.flat}) WHERE {where}
                    QUALIFY 1 = rank() OVER (
                        PARTITION BY source_table, {self.key} ORDER BY {descending("_loader_batch_runtime")}))
            ) n LEFT JOIN {rates} x ON x.date = n.date AND x.to_currency_code = n.currency_code)
        """

    def keyed(self, where: str = "true", rates: str = "exchange_rates") -> str:
        """The greatest of those rows for each key."""
        winner = f"row_number() OVER (PARTITION BY {self.key} ORDER BY {self.greatest_first}) = 1"
        return f"SELECT * FROM ({self.rows(where, rates)}) QUALIFY {winner}"

    @property
    def greatest_first(self) -> str:
        """The order among the rows of a key. A time zone offset counts last."""
        names = sorted(
            map(str.strip, self.columns.split(",")),
            key=lambda name: (name == "offset_minutes", name),
        )
        return descending(
            ", ".join(["_loader_batch_runtime", "_loader_batch_id", *names])
        )

    def improved(self, stored: str, incoming: str) -> str:
        """A stored table after a later run has written the rows that are new or strictly greater."""
        winner = f"row_number() OVER (PARTITION BY {self.key} ORDER BY {self.greatest_first}, _last_updated) = 1"
        return (
            f"SELECT * FROM (FROM {stored} UNION ALL FROM {incoming}) QUALIFY {winner}"
        )

    def merged(self, stored: str, incoming: str) -> str:
        """A stored table after an upsert."""
        return f"FROM {incoming} UNION ALL FROM {stored} s ANTI JOIN {incoming} i ON {same(self.key, 's', 'i')}"

    def runs(self, first_rates: str = "exchange_rates", lookback_days: int = 30) -> str:
        """A WITH clause for the rows that the first and the second run write."""
        recent = f"_loader_batch_runtime >= {cutoff_sql('first_run', lookback_days)}"
        report = replace(self, flat="FROM flat")
        return f"""
        WITH flat AS MATERIALIZED ({self.flat}),
             first_run AS MATERIALIZED ({stamped(report.keyed(BEFORE_FIRST_RUN, first_rates), "run-1", "2024-04-01")}),
             second_run AS MATERIALIZED ({stamped(report.keyed(recent), "run-2")})
        """

    def refreshed(
        self, first_rates: str = "exchange_rates", lookback_days: int = 30
    ) -> str:
        """The stored table after both runs."""
        return f"{self.runs(first_rates, lookback_days)} SELECT * FROM ({self.merged('first_run', 'second_run')})"


CAMPAIGNS = ReportSql(
    FLAT_CAMPAIGNS,
    _CAMPAIGN_COLUMNS,
    CAMPAIGN_KEY,
    "coalesce(campaign_id, 0) AS campaign_id",
)
PRODUCTS = ReportSql(
    FLAT_PRODUCTS,
    _SHOPPING_COLUMNS,
    SHOPPING_KEY,
    "coalesce(product_item_id, '') AS product_item_id, coalesce(product_title, '') AS product_title",
)
JSON_CAMPAIGNS = ReportSql(
    FLAT_JSON_CAMPAIGNS,
    _CAMPAIGN_COLUMNS,
    CAMPAIGN_KEY,
    "coalesce(campaign_id, '') AS campaign_id, coalesce(currency_code, '') AS currency_code",
)
JSON_PRODUCTS = ReportSql(FLAT_JSON_PRODUCTS, _SHOPPING_COLUMNS, SHOPPING_KEY)

CAMPAIGN_REPORT = stamped(CAMPAIGNS.rows())
SHOPPING_REPORT = stamped(PRODUCTS.rows())
CAMPAIGN_REPORT_JSON = stamped(JSON_CAMPAIGNS.rows())
SHOPPING_REPORT_JSON = stamped(JSON_PRODUCTS.rows())

CAMPAIGN_REPORT_NO_CONVERSION = f"""
SELECT * REPLACE (CAST(NULL AS VARCHAR) AS exchange_currency_code)
FROM ({stamped(CAMPAIGNS.rows(rates="(FROM exchange_rates WHERE false)"))})
"""

_HOUSE_PRODUCTS = f"""
SELECT f.* REPLACE ('House' AS brand, split_part(table_name, '_', 3) AS store)
FROM ({FLAT_PRODUCTS}) f JOIN source_catalog USING (source_table)
"""

SHOPPING_REPORT_CUSTOM_SETTINGS = stamped(
    replace(PRODUCTS, flat=_HOUSE_PRODUCTS).rows(
        rates="(FROM exchange_rates WHERE from_currency_code = 'USD')"
    )
)

_CLEANED_COLUMNS = """
    campaign_advertising_channel_type AS channel_type, clicks,
    CASE WHEN isfinite(conversions) THEN conversions END AS conversions, cost_micros,
    CASE WHEN isfinite(conversions_value) THEN conversions_value END AS conversions_value, impressions,
    _loader_batch_runtime, _loader_batch_id
"""
_TIE_BREAKERS = "channel_type, clicks, conversions, conversions_value, cost_micros, currency_code, impressions, store"


def latest_campaign_fetches_sql(
    key: str = "date, campaign_id", where: str = "true"
) -> str:
    """The greatest fetch for each key, among those that name a day and a campaign and meet a condition."""
    return f"""
    SELECT * FROM (
        SELECT date, campaign_id, brand, store, currency_code, campaign_name, {_CLEANED_COLUMNS}
        FROM ({FLAT_CAMPAIGNS}) WHERE date IS NOT NULL AND campaign_id <> 0 AND {where})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {key}
        ORDER BY {descending(f"_loader_batch_runtime, _loader_batch_id, brand, campaign_name, {_TIE_BREAKERS}")})
    """


CAMPAIGN_CURRENT = latest_campaign_fetches_sql()
CAMPAIGN_VERSIONS = latest_campaign_fetches_sql(
    "date, campaign_id, _loader_batch_runtime", "_loader_batch_runtime IS NOT NULL"
)

SHOPPING_CURRENT = f"""
SELECT * FROM (
    SELECT customer_resource_name, date, ad_group_id, campaign_id, {PRODUCTS.defaults},
           brand, store, currency_code, {_CLEANED_COLUMNS}
    FROM ({FLAT_PRODUCTS}) WHERE date IS NOT NULL AND campaign_id <> 0)
QUALIFY 1 = row_number() OVER (
    PARTITION BY {SHOPPING_KEY}
    ORDER BY {descending(f"_loader_batch_runtime, _loader_batch_id, brand, {_TIE_BREAKERS}")})
"""

IDENTIFIED_PRODUCTS = f"SELECT * FROM ({SHOPPING_CURRENT}) WHERE product_item_id <> ''"

CAMPAIGN_INCREMENTAL_REFRESH = CAMPAIGNS.refreshed()
SHOPPING_INCREMENTAL_REFRESH = PRODUCTS.refreshed()
CAMPAIGN_INCREMENTAL_REFRESH_JSON = JSON_CAMPAIGNS.refreshed()
SHOPPING_INCREMENTAL_REFRESH_JSON = JSON_PRODUCTS.refreshed()
CAMPAIGN_REFRESH_KEY_OVERRIDE = replace(CAMPAIGNS, key="date, campaign_id").refreshed()
INCREMENTAL_REFRESH = CAMPAIGNS.refreshed(lookback_days=7)
CAMPAIGN_REFRESH_PARTITION_OVERRIDE = CAMPAIGN_INCREMENTAL_REFRESH

_LAST_DAY = f"landed_at < TIMESTAMP '2024-04-02' AND _loader_batch_runtime >= {cutoff_sql('first_run', 1)}"

CAMPAIGN_DAILY_REFRESH = f"""
WITH first_run AS MATERIALIZED ({stamped(CAMPAIGNS.keyed(BEFORE_FIRST_RUN), "run-1", "2024-04-01")}),
     next_day AS MATERIALIZED ({stamped(CAMPAIGNS.keyed(_LAST_DAY), "next-day", "2024-04-02")})
SELECT * FROM ({CAMPAIGNS.merged("first_run", "next_day")})
"""

_PRODUCTS_WITH_OFFSETS = f"""
SELECT *, CASE WHEN offset_hours BETWEEN -24 AND 24 THEN round(offset_hours * 60)::INT ELSE 0 END AS offset_minutes
FROM ({FLAT_PRODUCTS}) LEFT JOIN timezone_offsets USING (source_table)
"""

SHOPPING_REFRESH_STANDARDISED = f"""
SELECT * EXCLUDE (offset_minutes), cost_micros / 1e6 / nullif(exchange_currency_rate, 0) AS converted_cost,
       conversions_value / nullif(exchange_currency_rate, 0) AS converted_value, offset_minutes,
       make_timestamp(_loader_batch_runtime * 1000) + to_minutes(offset_minutes) AS local_loaded_at
FROM ({replace(PRODUCTS, flat=_PRODUCTS_WITH_OFFSETS, columns=f"{_SHOPPING_COLUMNS}, offset_minutes").refreshed()})
"""

_IS_NEW_SOURCE = "source_table IN (SELECT source_table FROM source_catalog WHERE created_at >= TIMESTAMP '2024-04-01')"

SHOPPING_SOURCE_BACKFILL = PRODUCTS.improved(
    f"({SHOPPING_INCREMENTAL_REFRESH})",
    f"({stamped(PRODUCTS.keyed(_IS_NEW_SOURCE), 'backfill', '2024-06-02')})",
)


def _repaired_column_sql(column: str) -> str:
    names_row = same(
        ", ".join(["source_table", "loader_batch_runtime", *SHOPPING_RECORDS]), "r", "q"
    )
    repairs = (
        f"FROM shopping_json_repairs r WHERE column_name = '{column}' AND {names_row}"
    )
    return f"coalesce((SELECT arg_max([repaired_text], repair_id) {repairs}), [q.{column}])[1] AS {column}"


_REPAIRED = f"""
SELECT * REPLACE ({", ".join(map(_repaired_column_sql, SHOPPING_RECORDS))})
FROM ({_RAW_JSON_PRODUCTS} WHERE coalesce({", ".join(map(json_fault, SHOPPING_RECORDS))}) IS NOT NULL) q
"""
_FLAT_REPAIRED_PRODUCTS = f"SELECT {_JSON_PRODUCT_FIELDS} FROM ({_unnest_json_sql('FROM repaired', SHOPPING_RECORDS)})"

QUARANTINE_REPLAY = f"""
WITH repaired AS MATERIALIZED ({_REPAIRED}),
     built AS ({stamped(JSON_PRODUCTS.keyed())}),
     released AS ({stamped(replace(JSON_PRODUCTS, flat=_FLAT_REPAIRED_PRODUCTS).keyed(), "replay", "2024-06-02")})
{JSON_PRODUCTS.improved("built", "released")}
"""

SHOPPING_REFRESH_WITH_REPAIRS = f"""
WITH repaired AS MATERIALIZED ({_REPAIRED})
FROM ({replace(JSON_PRODUCTS, flat=f"{FLAT_JSON_PRODUCTS} UNION ALL {_FLAT_REPAIRED_PRODUCTS}").refreshed()})
"""

CAMPAIGN_REFRESH_LATE_RATES = f"""
SELECT {CAMPAIGN_KEY}, currency_code, exchange_currency_rate, exchange_currency_code, _loader_batch_runtime, _run_id
FROM ({CAMPAIGNS.refreshed(first_rates="(FROM exchange_rates WHERE date < DATE '2024-02-15')")})
"""

CAMPAIGN_FULL_REFRESH_DRIFT = f"""
SELECT n.date, n.campaign_id, n.campaign_name,
       CASE WHEN o._run_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       o._loader_batch_runtime AS old_runtime, n._loader_batch_runtime AS new_runtime,
       o.clicks AS old_clicks, n.clicks AS new_clicks,
       o.cost_micros AS old_cost_micros, n.cost_micros AS new_cost_micros
FROM ({CAMPAIGNS.keyed()}) n LEFT JOIN ({CAMPAIGN_INCREMENTAL_REFRESH}) o ON {same(CAMPAIGN_KEY, "o", "n")}
WHERE o._run_id IS NULL OR NOT ({same(_CAMPAIGN_COLUMNS, "o", "n")})
"""

_RUN_TOTALS = """
    date, _run_id, count(*) AS row_count, coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros
"""

REFRESH_REPORTS = f"""
SELECT 'campaign' AS report, {_RUN_TOTALS} FROM ({CAMPAIGN_INCREMENTAL_REFRESH}) GROUP BY ALL
UNION ALL
SELECT 'shopping', {_RUN_TOTALS} FROM ({stamped(PRODUCTS.keyed(BEFORE_FIRST_RUN), "run-1")}) GROUP BY ALL
"""

SHOPPING_REFRESH_RESTART = f"""
SELECT {_RUN_TOTALS}, max(_loader_batch_runtime) AS newest_runtime FROM ({SHOPPING_INCREMENTAL_REFRESH}) GROUP BY ALL
"""


def _monthly_refreshes_sql(months: range) -> str:
    report = replace(CAMPAIGNS, flat="FROM flat")
    steps = [
        f"flat AS MATERIALIZED ({FLAT_CAMPAIGNS})",
        f"target_{months[0] - 1} AS ({report.keyed('false')})",
    ]
    entries = []
    for month in months:
        stored = f"target_{month - 1}"
        incoming = f"incoming_{month}"
        target = f"target_{month}"
        cutoff = "NULL::BIGINT" if month == months[0] else cutoff_sql(stored)
        visible = f"landed_at < make_date(2024, {month}, 1) AND ({cutoff} IS NULL OR _loader_batch_runtime >= {cutoff})"
        steps.append(f"{incoming} AS MATERIALIZED ({report.keyed(visible)})")
        steps.append(f"{target} AS MATERIALIZED ({report.merged(stored, incoming)})")
        matching = f"JOIN {stored} s ON {same(CAMPAIGN_KEY, 's', 'i')}"
        entries.append(f"""
        SELECT make_date(2024, {month}, 1) AS run_date, {cutoff} AS cutoff,
               (SELECT count(*) FROM {incoming} i ANTI {matching}) AS inserted_rows,
               (SELECT count(*) FROM {incoming} i SEMI {matching}) AS replaced_rows,
               count(*) AS target_rows, coalesce(sum(clicks), 0)::BIGINT AS target_clicks
        FROM {target}
        """)
    return f"WITH {', '.join(steps)} {'UNION ALL'.join(entries)}"


CAMPAIGN_SCHEDULED_REFRESHES = _monthly_refreshes_sql(range(2, 7))

_METRICS = "clicks, impressions, cost_micros, conversions, conversions_value"

SHOPPING_MERGE_CHANGES = f"""
{PRODUCTS.runs()}
SELECT n.customer_resource_name, n.date, n.ad_group_id, n.campaign_id, n.product_item_id, n.product_title,
       CASE WHEN o._run_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       {", ".join(f"coalesce(n.{m}, 0) - coalesce(o.{m}, 0) AS {m}_delta" for m in _METRICS.split(", "))}
FROM second_run n LEFT JOIN first_run o ON {same(SHOPPING_KEY, "o", "n")}
WHERE o._run_id IS NULL OR NOT ({same(_METRICS, "o", "n")})
"""

SHOPPING_RAW_COMPACTION = f"""
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS raw_row FROM shopping_raw SEMI JOIN ({SHOPPING_SOURCES}) USING (source_table)),
flat AS (
    SELECT source_table, raw_row, _loader_batch_runtime IS NOT DISTINCT FROM max(_loader_batch_runtime) OVER (
               PARTITION BY source_table, customer.resource_name, segments.date, ad_group.id, campaign.id,
                            segments.product_item_id, segments.product_title) AS chosen
    FROM ({unnest_sql("FROM numbered", SHOPPING_RECORDS)}))
SELECT source_table, count(DISTINCT raw_row) AS rows_before, count(DISTINCT raw_row) FILTER (chosen) AS rows_after,
       rows_before - rows_after AS rows_dropped
FROM flat GROUP BY source_table
"""
