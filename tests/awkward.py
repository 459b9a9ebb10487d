"""A small synthetic edge-case dataset. Low cardinality makes ties, duplicates and nulls common."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from refinery import model

BATCH_DATES = [date(2024, 12, 8), date(2024, 12, 15)]

NAMES = [
    "Ann",
    "Anne",
    " ann",
    "An",
    "Nan",
    "Ana\t",
    "Zoë",
    "Zoe ",
    "𠮷田",
    "吉田",
    "A",
    "",
    " ",
    None,
]
CUSTOMER_KEYS = [
    "CU1",
    "CU1",
    "cu1 ",
    " CU1",
    "",
    "  ",
    None,
    *(f"CU{n}" for n in range(2, 40)),
]
PRODUCT_KEYS = ["AA-BB-HOT"] * 6 + ["aa-bb-hot ", "CC-DD-HOT"]
PRODUCT_KEYS += ["AA-BB-K2", "ZZ-ZZ-K3", "CC-DD-K4        ", "AA-BB", "", None]
SOLD_KEYS = ["HOT"] * 4 + ["hot ", " HOT", "K2", "K3", "K4", "K9", "", None]
EDGE_CASE_INT_DATES = [
    0,
    None,
    -2023011,
    2023011,
    202301011,
    20230229,
    20240229,
    20231301,
    20230100,
    18991231,
    20990101,
]

# Synthetic field values, deliberately malformed or borderline.
EDGE_CASE_FIELDS = [
    *[
        "",
        " ",
        " 7 ",
        "+7",
        "-0",
        "0" * 30 + "7",
        "7.0",
        "1e3",
        "٧",
        "7\t",
        "7\r",
        "2147483648",
        str(2**63),
    ],
    *[
        "2023-02-29",
        " 2024-02-29 ",
        "2024-2-9",
        "0000-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01T10:00:00",
    ],
    *[
        "2024-01-01 10:00",
        "2024-03-10 02:30:00",
        "1000-01-01",
        "NULL",
        '"q"',
        "a\\",
        "a,b",
        "𠮷" * 50,
        "x" * 51,
    ],
]
VALID_FIELDS = {
    "bigint": "12",
    "int": "3",
    "string": "Ab",
    "date": "2020-05-06",
    "timestamp_ntz": "2020-05-06 07:08:09",
}


def generate_edge_case_tables(seed: int = 0) -> dict[model.Table, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_customer_id():
        return choice(
            [
                7,
                None,
                -3,
                2**40,
                rng.randrange(60),
                rng.randrange(60),
                rng.randrange(60),
            ]
        )

    def random_date() -> date:
        return date(2019, 11, 1) + timedelta(rng.randrange(64) * 30 + choice([0, 0, 1]))

    def make_customer():
        codes = ["S", "m ", " F", "Male", "", None]
        created = choice([date(2020, 1, 1), date(2020, 1, 2), date(2021, 1, 1), None])
        return (
            random_customer_id(),
            choice(CUSTOMER_KEYS),
            choice(NAMES),
            choice(NAMES),
            choice(codes),
            choice(codes),
            created,
        )

    def make_product():
        start = datetime.combine(random_date(), datetime.min.time()) + timedelta(
            hours=choice([0, 0, 5])
        )
        start = choice([start] * 9 + [None])
        end = choice([None, datetime(2024, 3, 10, 2, 30)])
        name = choice(["Bolt", " Nut", "  ", None])
        cost = choice([5, 9, 0, -1, None])
        line = choice(["M", "r ", "X", None])
        return (
            choice([None, rng.randrange(60), rng.randrange(60)]),
            choice(PRODUCT_KEYS),
            name,
            cost,
            line,
            start,
            end,
        )

    def make_sale():
        order_date = random_date()
        dates = [
            int(f"{order_date + timedelta(choice([0, 0, 1, 3, 9]) * i):%Y%m%d}")
            for i in range(3)
        ]
        dates = [choice([value] * 5 + [choice(EDGE_CASE_INT_DATES)]) for value in dates]
        order_number = choice(
            ["SO1", "so1 ", "", None, *(f"SO{rng.randrange(40)}" for _ in range(4))]
        )
        measures = map(
            choice,
            [
                [50, 50, -7, 0, 10**9, None],
                [2, 2, 1, 0, -1, None],
                [25, 25, 4, -25, 0, 10**6, None],
            ],
        )
        return order_number, choice(SOLD_KEYS), random_customer_id(), *dates, *measures

    def make_demographics():
        cid = choice(
            [
                None,
                *(
                    choice(["NAS", "nas", "", "NASNAS"]) + (choice(CUSTOMER_KEYS) or "")
                    for _ in range(9)
                ),
            ]
        )
        birth_date = choice(
            [date(1980, 5, 5)] * 5
            + [date(1924, 1, 1), date(1900, 1, 1), date(2025, 1, 2), None]
        )
        return cid, birth_date, choice(["F", " male ", "FEMALE", "M\r", "", None])

    def make_location():
        cid = choice(
            [None, "CU–1", "-", *(f"CU-{rng.randrange(40)}" for _ in range(6))]
        )
        return cid, choice(
            [
                "DE\r",
                "\xa0usa ",
                "U\nS",
                "France",
                "FRANCE",
                "Österreich\t",
                " \r\n",
                None,
            ]
        )

    def make_category():
        labels = ["Parts", " Parts", "parts ", "No\r", " ", None]
        return (
            choice(["AA_BB", "aa_bb ", "CC_DD", "", None]),
            choice(labels),
            choice(labels),
            choice(labels),
        )

    def generate_rows(make_row, count: int, batched: bool = False) -> list[tuple]:
        rows = [
            (*make_row(), choice(BATCH_DATES)) if batched else make_row()
            for _ in range(count)
        ]
        return rows + rows[:3] * 3

    def generate_csv_lines():
        paths = [(extract.path, extract.table) for extract in model.EXTRACTS] + [
            ("crm/notes.csv", model.RAW_SALES)
        ]
        for file_id, (path, table) in enumerate(paths * 3):
            header = choice(["\ufeff", "", " "]) + choice([",", ", ", ";"]).join(
                table.columns
            )
            lines = [choice([header, header.upper(), ""])]
            for _ in range(choice([0, 60, 60])):
                fields = [VALID_FIELDS[data_type] for data_type in table.types.values()]
                for _ in range(choice([1, 1, 2])):
                    fields[rng.randrange(len(fields))] = choice(EDGE_CASE_FIELDS)
                lines.append(choice([",".join(fields)] * 19 + [""]))
            line_ending = choice(["", "\r"])
            yield from (
                (file_id, line_number, path, line + line_ending)
                for line_number, line in enumerate(lines, start=1)
            )

    customers = generate_rows(make_customer, 110)
    new_customers = [
        (100 + i, *make_customer()[1:], batch_date)
        for i, batch_date in enumerate(BATCH_DATES)
    ]
    return {
        model.RAW_CUSTOMERS: customers,
        model.RAW_PRODUCTS: generate_rows(make_product, 200),
        model.RAW_SALES: generate_rows(make_sale, 800),
        model.RAW_DEMOGRAPHICS: generate_rows(make_demographics, 90),
        model.RAW_LOCATIONS: generate_rows(make_location, 60),
        model.RAW_CATEGORIES: generate_rows(make_category, 12),
        model.CUSTOMER_BATCHES: generate_rows(make_customer, 60, batched=True)
        + new_customers,
        model.PRODUCT_BATCHES: generate_rows(make_product, 30, batched=True),
        model.SALES_BATCHES: generate_rows(make_sale, 80, batched=True),
        model.NEXT_CUSTOMERS: customers[20:] + generate_rows(make_customer, 30),
        model.LINE_ARCHIVE: list(generate_csv_lines()),
    }
