"""A small test dataset of edge cases and malformed values that still conform to the table schemas.

All names, addresses, phone numbers, card numbers and corrupted values here are synthetic.
"""

import random

from tests.files import encode
from tests.support import make_landing_row

_BAD_DATES = [None, "", "pending", "2023-02-30", "31/12/2022", "0000-00-00"]
_BAD_DATES += ["2023-05-05 ", "2023-5-5", "2023-01-01 25:00:00"]
_ARRIVALS = [
    "3days",
    "7 days",
    "2.9days",
    "12",
    "-4days",
    "9999days",
    "1day",
    "4Days",
    "",
    None,
]
_PRICES = [
    "$0.10",
    "$0.20",
    "$0.30",
    "₱12",
    "€1.234,50",
    "-£5",
    "¥ 7.5",
    "$1,234.50",
    "3.5",
]
_PRICES += ["free", "$4.9.9", "", None]
_QUANTITIES = ["1pc", "3pcs", "x2.5kg", "1,200", "-3", "0", "none", "", None]
_RATES = [0.0, 0.37, 1.25, 2.0, 40.0, -3.0, float("nan"), float("inf"), None]
_PHONES = [
    "(555) 010-2030",
    "007.12",
    "555-0102 x9",
    "9223372036854775807",
    "9223372036854775808",
    "none",
    None,
]
_COUNTRIES = ["Volmark", "volmark", "Viet Nam", "CuraÃ§ao", "", None]
_NAMES = ["Ana Öst", " ANA ÖST ", 'Bo, "Jr"', "李 😀", "李 ～", "two\nlines", "", None]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every table. Most ID columns are skewed, with one hot key in about a third of the rows."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_id(prefix: str, count: int, hot_key_ratio: float = 1 / 3):
        return (
            prefix + "1"
            if rng.random() < hot_key_ratio
            else choice([None, *(f"{prefix}{n}" for n in range(2, count))])
        )

    def random_timestamp():
        year = choice([2019, 2021, 2022, 2023, 2024])
        month = choice([1, 3, 4, 12])
        day = choice([1, 12, 28])
        date_strings = [f"{year}-{month:02}-{day:02}", f"{month}/{day}/{year}"]
        return (
            choice(_BAD_DATES)
            if rng.random() < 0.15
            else choice(date_strings) + choice(["", " 02:30:00", "T23:59:59"])
        )

    def make_rows_with_duplicates(name: str, count: int, make_record) -> list[tuple]:
        source_files = [
            f"{name}1.csv",
            f"{name}1.v2.json",
            f"{name.title()} Late-2.xlsx",
            f"{name}3.csv",
        ]
        records = [make_record() for _ in range(count)]
        rows = [
            (*record, choice([0, 1, None]), choice(source_files))
            for record in records + records[::7]
        ]
        return rows + rows[::11]

    def random_order_id(hot_key_ratio: float = 0.03):
        return random_id("O", 70, hot_key_ratio)

    def make_contact() -> tuple:
        return (
            choice(_NAMES),
            choice(["A", "B", None]),
            choice(["S", None]),
            choice(_COUNTRIES),
            choice(_PHONES),
            random_timestamp(),
        )

    def make_user() -> tuple:
        address = (
            choice(["1 Way", None]),
            "S",
            choice(["A", "B"]),
            choice(_COUNTRIES[:2] + [None]),
        )
        device = choice([None, "", "shared", *(f"d{n}" for n in range(150))])
        birthdate = choice(["1990-01-02", "1/2/1990 10:00:00", random_timestamp()])
        return (
            random_id("U", 30, 0.15),
            random_timestamp(),
            choice(_NAMES),
            *address,
            birthdate,
            None,
            device,
            choice(["basic", None]),
            "u.json",
        )

    def make_line_item(*values) -> tuple:
        return random_order_id(), choice([1, 2, 3, None]), *values

    campaigns = [
        '0\tCAMPAIGN1\tspring\t"fresh picks"\t10pct',
        '1\tCAMPAIGN1\tagain\t" our "best" yet "\t25 percent',
        '2CAMPAIGN2big"50% off\nall"5%',
        "3\tCAMPAIGN3\tloud 5PCT",
        "4\tCAMPAIGN3\tloud 5PCT",
        '5\tCAMPAIGN4\t\t""\thalf price',
        '6\tdraft\t" "\t15%%',
        "",
        None,
    ]
    product_types = ["tools", "toolss", "Tools", "garden", "", None]
    return {
        "order_data": make_rows_with_duplicates(
            "orders",
            80,
            lambda: (
                random_order_id(),
                random_id("U", 35),
                choice(_ARRIVALS),
                random_timestamp(),
            ),
        ),
        "line_item_data_prices": make_rows_with_duplicates(
            "prices", 160, lambda: make_line_item(choice(_PRICES), choice(_QUANTITIES))
        ),
        "line_item_data_products": make_rows_with_duplicates(
            "products", 300, lambda: make_line_item(random_id("P", 9))
        ),
        "order_delays": make_rows_with_duplicates(
            "delays",
            40,
            lambda: (random_order_id(), choice([-1, 0, 2, 5, 9, 4000, None])),
        ),
        "product_list": make_rows_with_duplicates(
            "list",
            9,
            lambda: (random_id("P", 8, 0.1), choice(_NAMES), choice(product_types)),
        ),
        "user_data": [make_user() for _ in range(45)],
        "merchant_data": make_rows_with_duplicates(
            "merchants",
            14,
            lambda: (random_id("M", 12, 0.1), choice(_NAMES), *make_contact()),
        ),
        "staff_data": make_rows_with_duplicates(
            "staff",
            12,
            lambda: (
                random_id("S", 8, 0.1),
                "N",
                choice(["a", "Z", None]),
                *make_contact(),
            ),
        ),
        "order_with_merchant_data": make_rows_with_duplicates(
            "links",
            60,
            lambda: (random_order_id(), random_id("M", 14), random_id("S", 9)),
        ),
        "campaign_data": [(record,) for record in campaigns],
        "transactional_campaign_data": make_rows_with_duplicates(
            "offers",
            40,
            lambda: (
                random_order_id(),
                random_id("CAMPAIGN", 7),
                choice([0, 1, 1, 2, None]),
                random_timestamp(),
                choice(_ARRIVALS),
            ),
        ),
        "landing_files": _make_user_files() + _make_side_feed_files(),
        "product_costs": [(f"P{n % 6}", choice(_RATES)) for n in range(14)],
        "exchange_rates": [
            (choice("$€₱£"), random_timestamp(), choice(_RATES)) for _ in range(60)
        ],
    }


def _make_user_files() -> list[tuple]:
    jobs_csv = ',user_id,job_title,job_level\n0,U1,"a, b",NA\n1,U1,"a, b",\n2,,x,y'
    card_columns = ["user_id", "credit_card_number", "issuing_bank"]
    return [
        make_landing_row("customer_management/user_job_1.csv", jobs_csv),
        make_landing_row(
            "customer_management/user_job_2.csv", "job_title,user_id\nstale,U2\n", day=1
        ),
        make_landing_row(
            "customer_management/user_job_2.v2.csv",
            "\ufeffjob_title,user_id\r\nfresh,U2\r\nnone,U99\r\n",
            day=2,
        ),
        make_landing_row(
            "customer_management/user_job_2.v3.csv",
            'job_title,user_id\n"cut off',
            day=3,
        ),
        make_landing_row(
            "customer_management/user_credit_card_1.json",
            '[{"user_id": "U1", "issuing_bank": "Embankment"}]',
        ),
        make_landing_row(
            "customer_management/user_credit_card_2.json",
            encode("json", card_columns, [["U3", "0000-1", "ébank"]] * 2),
        ),
        make_landing_row(
            "customer_management/user_credit_card_3.json", '[{"user_id": "U4"'
        ),
    ]


def _make_side_feed_files() -> list[tuple]:
    price_rows = [
        [0, "O1", "$5", "2pcs"],
        [0, "O1", "€5.0", "2pcs"],
        [1, "O1", "$5", "2pcs"],
        [2, None, "free", None],
    ]
    staff_move_rows = [["S1", "3/12/2023 02:30:00", "kim", 1]] * 2 + [
        [None, "2023-02-30", None, None]
    ]
    files = []
    for index, extension in enumerate(
        ["csv", "json", "xlsx", "html", "parquet", "pickle", "pkl"]
    ):
        header = [
            "Unnamed: 0",
            "order_id",
            " price " if index % 2 else "price",
            "quantity",
        ]
        files.append(
            make_landing_row(
                f"operation/Price Backfill-{index}.{extension}",
                encode(extension, header, price_rows),
            )
        )
        header = ["staff_id", "creation_date", "updated_by", "grade"]
        files.append(
            make_landing_row(
                f"enterprise/staff_moves_{index}.{extension}",
                encode(extension, header, staff_move_rows),
            )
        )
    return files + [
        make_landing_row(
            "operation/Price Backfill-7.csv", "quantity,price,order_id\n-2,-3.5,O2\n"
        ),
        make_landing_row(
            "operation/Price Backfill-8.json",
            '[{"order_id": "O3", "price": -4}, {"price": "£2", "quantity": 3}]',
        ),
        make_landing_row(
            "operation/delays_1.csv", "order_id,delay in days\nO1,3\nO2,12500000.5\n"
        ),
        make_landing_row(
            "operation/delays_2.csv",
            "delay in days,order_id\n3,O1\n12500000.5,O2\nsoon,SKU-02-31\n",
        ),
        make_landing_row("operation/delays_3.csv", "order_id,delay in days\n"),
        make_landing_row("operation/delays_4.csv", "order_id,note\nO1,\n"),
        make_landing_row("operation/delays_5.csv", "note,order_id\nNA,O1\n"),
        make_landing_row("operation/pg_stats.csv", "a\n1\n"),
        make_landing_row("operation/archive/delays_6.csv", "order_id\nO9\n"),
        make_landing_row(
            "enterprise/staff_moves_0.v2.json", '[{"staff_id": "S7", "memo": null}]'
        ),
        make_landing_row("enterprise/done_cleaned.csv", "a\n1\n"),
        make_landing_row(
            "business/header_only.html", "<table><tr><th>a</th><th></th></tr></table>"
        ),
        make_landing_row("business/shouting.CSV", "a\n1\n"),
        make_landing_row("business/broken.pkl", b"\x80\x04cut off"),
        make_landing_row("marketing/empty.csv", b""),
        make_landing_row("marketing/latin.csv", "name\nJosé\n".encode("latin-1")),
        make_landing_row("marketing/fine.csv", "name\nJosé\n"),
        make_landing_row("notes/readme.txt", "nothing to load"),
        make_landing_row("stray.csv", "a\n1\n"),
    ]
