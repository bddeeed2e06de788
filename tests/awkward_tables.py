"""Small input tables with nulls, ties, duplicates, hot keys, boundary values and unusual strings.

All names, addresses and malformed lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyhouse.sources.inputs import FEEDS
from tallyhouse.sources.schemas import FACT, FACT_LAYOUT

EDGE_CASE_STRINGS = [
    "",
    " ",
    "\N{NO-BREAK SPACE}",
    "a\tb",
    "a\nb",
    "a\r",
    '"\\',
    "É",
    "é",
]
# These two sort in opposite orders by UTF-16 code unit and by code point.
EDGE_CASE_STRINGS += ["\N{HALFWIDTH WHITE CIRCLE}", "\N{GRINNING FACE}"]
EDGE_CASE_IDS = [0, -1, 12, 2**63 - 1, -(2**63)]
DELIVERY_NUMBERS = [20250923001, 20250930001]

# Start of daylight saving time in New York: clocks skipped from 02:00 to 03:00.
DST_TRANSITION = datetime(2025, 3, 9, 2)

CODES = {
    "country_code": ["US", "US", "GB", "NA", "us", "US "],
    "customer_status": ["ACTIVE", "ACTIVE", "INACTIVE"],
    "order_status": ["DELIVERED", "DELIVERED", "PLACED", "CANCELLED", "cancelled"],
    "channel": ["WEB", "STORE", "web"],
    "product_code": [
        "SV-1",
        "SV-1",
        "A",
        "B",
        "C",
        "23",
        "3",
        "007",
        "x|PROD=y",
        *"DEFGHIJ",
    ],
    "payment_mode": ["CARD", "CASH", "WALLET"],
    "payment_status": [
        "COMPLETED",
        "COMPLETED",
        "FAILED",
        "FAILED",
        "PENDING",
        "FAILED ",
    ],
    "order_value_segment": ["LOW_VALUE", "MID_VALUE", "HIGH_VALUE"],
    "revenue_impact_status": ["REVENUE_REALIZED", "REVENUE_REALIZED", "REVENUE_LOST"],
    "fct_order_sk": ["1A", "123"],
}
CHECKS = {
    "GROSS_AMOUNT_INTEGRITY_CHECK": "GROSS_AMOUNT",
    "SOURCE_TARGET_SUM_CHECK": "TOTAL_AMOUNT",
}
AMOUNTS = [
    "0",
    "0.05",
    "-0.05",
    "0.15",
    "-0.5",
    "10",
    "49.99",
    "50",
    "200",
    "200.01",
    "-200",
]
MALFORMED_FIELDS = [
    *(
        "",
        " 1",
        "1 ",
        "+1",
        "-",
        "-0",
        "007",
        "1.",
        ".5",
        "1.5",
        "1.555",
        "1e3",
        "١٢",
        "1\n",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "0" * 20,
        "1" * 11,
    ),
    *(
        "99999999.99",
        "100000000",
        "0" * 45 + "1.5",
        "2024-02-29",
        "2023-02-29",
        "2024-2-3",
    ),
    *("NaN", "0000-01-01", "0001-01-01", "1582-10-10", "2024-07-01 24:00:00.000000"),
    *(
        "2024-07-01 23:59:60.000000",
        "2024-07-01T10:00:00.000000",
        "2024-07-01 10:00:00.000",
    ),
    *(
        "0001-01-01 00:00:00.000000",
        "9999-12-31 23:59:59.999999",
        "2025-03-09 02:30:00.000000",
    ),
]


class _ValueGenerator:
    """Generates random values based on the column name."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def draw(self, name: str):
        pick = self.random.choice
        if self.chance(0.06):
            return None
        if name.endswith("_id") and name != "email_id":
            if self.chance(0.12):
                return 1
            id_limit = {"customer_id": 40, "order_id": 70}.get(name, 250)
            return (
                pick(EDGE_CASE_IDS)
                if self.chance(0.08)
                else self.random.randrange(2, id_limit)
            )
        if name.endswith("_ts"):
            return self.moment()
        if name == "order_date":
            return date(2025, 9, 16) - timedelta(
                days=pick([-3, 0, 7, 8, 30, 31, 90, 91, 20000])
            )
        if name == "unit_price":
            return Decimal(
                pick(["99999999.99", "500", "40"] if self.chance(0.05) else AMOUNTS[:6])
            )
        if name.endswith("amount"):
            return Decimal("9999999999.99" if self.chance(0.02) else pick(AMOUNTS))
        if name in ("quantity", "pay_latency_minutes", "processing_days"):
            return (
                pick([10**10, -(10**12)])
                if self.chance(0.04)
                else self.random.randrange(-1, 9)
            )
        if self.chance(0.08):
            return pick(EDGE_CASE_STRINGS)
        if name == "email_id":
            address = f"{pick(['', ' '])}{pick('aA')}{self.random.randrange(400)}@example.test"
            return "n/a" if self.chance(0.3) else address
        if name == "customer_name":
            return pick(["Name", " name", "NAME"]) + str(self.random.randrange(300))
        return pick(CODES[name])

    def moment(self) -> datetime:
        pick = self.random.choice
        if self.chance(0.01):
            return datetime(1969, 12, 31, 23, 59, 59, 999999)
        return DST_TRANSITION + timedelta(
            days=pick([0, 0, 0, 0, 1, 1, -40, 7, 14, 21, 28, 120, 150]),
            minutes=pick([-121, -30, 0, 30, 60, 100]),
            microseconds=pick([0, 0, 0, 1, -1, 500_000]),
        )

    def rows(self, columns: list[str], count: int) -> list[dict]:
        rows = [{name: self.draw(name) for name in columns} for _ in range(count)]
        return rows + [dict(row) for row in rows if self.chance(0.1)]


def _format_field(value) -> str:
    if isinstance(value, datetime):
        return value.isoformat(sep=" ", timespec="microseconds")
    return "" if value is None else str(value)


def _generate_deliveries(
    generator: _ValueGenerator, initial_rows: list[dict]
) -> list[dict]:
    rows = []
    for weeks, etl_nr in zip((20, 40), DELIVERY_NUMBERS):
        new_rows = generator.rows(list(initial_rows[0]), len(initial_rows) // 3)
        redelivered_rows = [
            dict(row) for row in initial_rows + rows if generator.chance(0.1)
        ]
        for row in new_rows + redelivered_rows:
            if row["updated_ts"] and generator.chance(0.6):
                row["updated_ts"] += timedelta(weeks=weeks * 2)
            rows.append({**row, "etl_nr": etl_nr})
    return rows


def _generate_stored_fact(generator: _ValueGenerator) -> list[dict]:
    rows = generator.rows(FACT.names, 400)
    for row in rows:
        if None not in (
            row["line_item_amount"],
            row["tax_amount"],
        ) and generator.chance(0.6):
            row["gross_amount"] = row["line_item_amount"] + row["tax_amount"]
    return rows


def _generate_extract_lines(
    generator: _ValueGenerator, fact_rows: list[dict]
) -> list[tuple]:
    names = FACT_LAYOUT.schema.names
    records = [
        dict(row) for row in fact_rows if generator.chance(0.85)
    ] + generator.rows(names, 20)
    for record in records:
        for name in generator.random.sample(
            names[2:], generator.random.choice([0, 0, 1, 3])
        ):
            record[name] = generator.draw(name)
    lines = [
        "\t".join(_format_field(record[name]) for name in names) for record in records
    ]
    lines += ["", "\t".join(names), "\t" * 19, "\t" * 21]
    for position in range(len(names)):
        lines += [
            "\t" * position + field + "\t" * (len(names) - 1 - position)
            for field in MALFORMED_FIELDS
        ]
    return list(enumerate(lines))


def _generate_audit_log(generator: _ValueGenerator) -> tuple[list[tuple], list[tuple]]:
    pick = generator.random.choice
    keys = [
        f"ORDER_ID={n}|PROD={code}"
        for n in (1, -2)
        for code in ("", "A", "x|PROD=y", "a\nb")
    ]
    keys += [
        None,
        "",
        "ORDER_ID=007",
        "ORDER_ID=5\n",
        "ORDER_ID=5|",
        "ORDER_ID=" + "9" * 19,
    ]
    keys += ["ORDER_ID=|PROD=A", " ORDER_ID=1", "ORDER_ID=" + "9" * 19 + "|PROD=A"]
    amounts = [
        "1.50",
        "-0.50",
        "007.00",
        "1.5",
        "1",
        "x",
        "9" * 20 + ".99",
        "9" * 21 + ".00",
    ]
    headers, details = [], []
    for check, code in CHECKS.items():
        for etl_nr in (0, *range(20240701001, 20240701009)):
            header_key = generator.random.getrandbits(40)
            run_ts = generator.moment()
            run_date = run_ts.date()
            n_details = pick([0, 3, 25, 25, 25])
            if etl_nr == 0 or generator.chance(0.9):
                result = (pick("FFFP"), pick([n_details, n_details, 1]), 100)
                headers.append(
                    (
                        header_key,
                        "TARGET",
                        check,
                        run_date,
                        *result,
                        etl_nr,
                        run_ts,
                        "SOURCE",
                    )
                )
            for _ in range(n_details if etl_nr else 0):
                record = (
                    generator.random.randrange(30),
                    header_key,
                    run_date,
                    pick(keys),
                    etl_nr,
                    run_ts,
                )
                details.append(
                    (*record, pick(amounts), code, pick(keys), pick(amounts), code)
                )
    return headers, details


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    generator = _ValueGenerator(seed)
    tables = {}
    for feed, count in zip(FEEDS, (45, 90, 240, 150)):
        tables[feed.table_name] = generator.rows(feed.schema.names, count)
        tables[f"{feed.name}_delta"] = _generate_deliveries(
            generator, tables[feed.table_name]
        )
    tables["stored_fact"] = _generate_stored_fact(generator)
    tables["extract_lines"] = _generate_extract_lines(generator, tables["stored_fact"])
    tables["audit_headers"], tables["audit_details"] = _generate_audit_log(generator)
    return tables
