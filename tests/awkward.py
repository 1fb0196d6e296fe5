"""Small, low-cardinality test tables that produce key collisions, tied loads and combinations of edge cases.

All data is synthetic, including the intentionally malformed JSON.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.rows import as_json, day, make_repair, runtime, write_tables

DAYS = [day(offset) for offset in (*range(24, 38), 59, 60, 90, 91, 100, 108)]
LOAD_DAYS = [10, 30, 30.5, 58, 59, 61, 69.1, 89, 89, 95, 110, 130]
STORES = [
    "lake.raw.Acme_US_AdFeed_",
    "lake.raw.Acme_US_AdFeedV2_",
    "lake.raw.Acme_CA_ADFEED_",
    "lake.raw.SoloAdFeed",
]
NON_MATCHING_STORES = ["lake.RAW.Acme_US_AdFeed_", "lake.raw.Acme_US_OtherFeed_"]
REPORT_NAMES = ["campaign", "shopping-performance-view"]
CURRENCIES = ["USD", "CAD", "CAD", "EUR", "NZD", "cad", "", None]
TITLES = [
    "Mug",
    "mug",
    "Crème jug",
    "Crème jug",
    "\U0001f375 Pot",
    "Ｍug",
    'Pan 12"\t',
    "",
    None,
]
NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]
EDGE_CASE_JSON = [
    "",
    "7",
    "null",
    '"text"',
    "[]",
    "{}",
    "[null]",
    '[3, "x"]',
    '[{"clicks": ',
    "[{}] and more",
    None,
]
EDGE_CASE_RECORDS = {
    "metrics": [
        '{"clicks": "12", "cost_micros": "1.5e3"}',
        ' [{"Clicks": "n/a", "impressions": 4.0}]\n',
        '[{"clicks": "1e3", "impressions": 10000000.0}]',
        '[{"clicks": "1,204"}]',
        '[{"clicks": 1.5}]',
        '[{"impressions": 9223372036854775808}]',
        '[{"conversions": "NaN"}]',
        '[true, {"clicks": 5}]',
    ],
    "segments": [
        '[{"date": "2024-02-30"}]',
        '[{"date": "2024-2-3"}]',
        '{"date": "2024-01-25"}',
    ],
    "campaign": [
        '[{"id": "1", "name": "A", "url_custom_parameters": "[{\\"key\\": \\"k\\\\u00e9\\"}]"}]',
        '[{"id": 2, "url_custom_parameters": "[{\\"key"}, {"id": 3, "url_custom_parameters": {"value": "v"}}]',
    ],
}


class RandomRowGenerator(random.Random):
    """Generator of random raw rows with mostly typical values and frequent edge cases."""

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.15 else default

    def records(self, factory):
        return self.mostly(
            [factory()],
            None,
            [],
            [None],
            [factory(), factory()],
            [factory(), None, factory()],
        )

    def metrics(self, odd_numbers):
        cost = self.randint(1, 30)
        return {
            "clicks": self.mostly(round(math.sqrt(cost) * self.uniform(2, 3)), None, 0),
            "conversions": self.mostly(
                self.choice([0.0, 0.0, 0.5, 2.0]), None, -1.0, *odd_numbers
            ),
            "cost_micros": self.mostly(cost * 500_000, None, 0, -250_001, 900_000_000),
            "conversions_value": self.mostly(
                self.choice([0.0, 0.125, 7.5]), None, -0.125, *odd_numbers
            ),
            "impressions": self.mostly(self.randint(1, 3), None, 0),
        }

    def campaign(self):
        return {
            "resource_name": self.choice(["campaigns/a", "campaigns/b", None]),
            "id": self.mostly(self.randint(1, 4), None, 0),
            "name": self.mostly("A", "a", "A ", None),
            "advertising_channel_type": self.choice(
                ["SEARCH", "SHOPPING", "PERFORMANCE_MAX", None]
            ),
            "url_custom_parameters": self.records(
                lambda: {"key": "k", "value": self.choice(["v", None])}
            ),
        }

    def segment(self):
        item_id = self.mostly(
            f"sku-{self.randint(1, 6)}",
            "SKU-1",
            f"é-{self.randint(1, 20)}",
            "É-1",
            "",
            None,
        )
        title = self.mostly(f"Title of {item_id}", *TITLES)
        return {
            "date": self.mostly(self.choice(DAYS), None, DAYS[0]),
            "product_item_id": item_id,
            "product_title": title,
        }

    def raw_row(self, report_name, odd_numbers):
        store_index = self.randrange(len(STORES))
        load_day = self.choice(LOAD_DAYS)
        delay = self.choice(
            [
                timedelta(0),
                timedelta(days=1),
                timedelta(days=1, microseconds=1),
                timedelta(days=40),
            ]
        )
        account = self.mostly("customers/1", None)

        def make_customer():
            return {
                "resource_name": account,
                "currency_code": self.mostly(CURRENCIES[store_index], *CURRENCIES),
            }

        return {
            "source_table": self.mostly(STORES[store_index], *NON_MATCHING_STORES)
            + report_name,
            "customer": self.records(make_customer),
            "campaign": self.records(self.campaign),
            "ad_group": self.records(
                lambda: {"id": self.mostly(1, 2, None), "name": self.choice(["x", "y"])}
            ),
            "metrics": self.records(lambda: self.metrics(odd_numbers)),
            "segments": self.records(self.segment),
            "shopping_performance_view": self.records(
                lambda: {"resource_name": self.choice(["view", None])}
            ),
            "_loader_user_id": self.choice([1, 2, None]),
            "_loader_batch_runtime": self.mostly(
                runtime(load_day), None, runtime(load_day) - 1
            ),
            "_loader_batch_id": self.mostly(1, 2, None),
            "landed_at": datetime(2024, 1, 1) + timedelta(days=load_day) + delay,
        }

    def raw_rows(self, report_name, odd_numbers=NON_FINITE_VALUES):
        """Generate raw rows, including exact duplicates and retries with different metrics, customer or source."""
        rows = [self.raw_row(report_name, odd_numbers) for _ in range(700)]
        replacements = [self.raw_row(report_name, odd_numbers) for _ in range(200)]
        changed_cols = [
            self.choice(["metrics", "customer", "source_table"]) for _ in replacements
        ]
        retries = [
            {**row, name: new[name]}
            for row, new, name in zip(rows, replacements, changed_cols, strict=False)
        ]
        return rows + rows[:50] + retries

    def steady_rows(self, report_name):
        """Generate daily rows for three campaigns in one store and currency, to support curve fitting."""
        fixed_fields = {
            "source_table": STORES[0] + report_name,
            "customer": [{"currency_code": "USD"}],
        }
        return [
            {
                **self.raw_row(report_name, NON_FINITE_VALUES),
                **fixed_fields,
                "campaign": [{"id": n}],
                "segments": [{"date": date}],
            }
            for n in (11, 12, 13)
            for date in DAYS
        ]

    def json_rows(self, report_name):
        def inject_edge_case(row):
            column = self.choice(list(EDGE_CASE_RECORDS))
            return as_json(
                row,
                **{column: self.choice(EDGE_CASE_JSON + EDGE_CASE_RECORDS[column] * 2)},
            )

        return [
            self.mostly(as_json(row), inject_edge_case(row))
            for row in self.raw_rows(report_name, odd_numbers=[])
        ]

    def repairs(self, json_rows):
        """Generate repairs for valid and invalid rows, including several per column and some that fix nothing."""
        columns = [*EDGE_CASE_RECORDS, "Metrics"]
        texts = [
            '[{"id": 1, "clicks": 77, "date": "2024-01-25"}]'
        ] * 20 + EDGE_CASE_JSON
        samples = (
            [self.choice(options) for options in (json_rows, columns, texts)]
            for _ in range(5 * len(json_rows))
        )
        return [make_repair(index, *repair) for index, repair in enumerate(samples)]

    def rates(self):
        def make_rate():
            value = self.mostly(
                self.choice([0.5, 1.25, 2.0]), None, 0.0, -1.0, *NON_FINITE_VALUES
            )
            base_currency = self.choice(["USD", "USD", "USD", "EUR", "CAD", None])
            return (
                self.mostly(self.choice(DAYS), None, day(0)),
                base_currency,
                self.choice(CURRENCIES),
                value,
            )

        return [make_rate() for _ in range(160)]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write stacked tables to `folder`, generated deterministically from `seed`."""
    generator = RandomRowGenerator(seed)
    campaign, shopping = REPORT_NAMES
    offsets = zip(
        STORES + NON_MATCHING_STORES,
        [-7.0, 5.5, 24.01, math.nan, -0.025, None],
        strict=True,
    )
    return write_tables(
        folder,
        also_listed=[
            f"{catalog}.raw.Idle_DE_AdFeed_{name}"
            for catalog in ("lake", "vault")
            for name in REPORT_NAMES
        ],
        campaign_raw=generator.raw_rows(campaign) + generator.steady_rows(campaign),
        shopping_raw=generator.raw_rows(shopping),
        campaign_raw_json=generator.json_rows(campaign),
        shopping_raw_json=(shopping_json_rows := generator.json_rows(shopping)),
        exchange_rates=generator.rates(),
        shopping_json_repairs=generator.repairs(shopping_json_rows),
        timezone_offsets=[(store + shopping, hours) for store, hours in offsets],
    )
