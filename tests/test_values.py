"""How single values read. All values, the corrupted ones too, are made up for the tests."""

import random
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.frames import create_literal_df
from martwright.functions import dates, naming, numbers, text
from martwright.functions.campaigns import extract_campaign_fields

CASES = {
    dates.parse_time: {
        "2022-07-09": datetime(2022, 7, 9),
        "2022-07-09T08:30:00": datetime(2022, 7, 9, 8, 30),
        "2/29/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "03/12/2023 02:30:00": datetime(2023, 3, 12, 2, 30),
        "0001-01-01": datetime(1, 1, 1),
        **dict.fromkeys(
            [
                "2022-02-30",
                "2/29/2023",
                "31/12/2022",
                "2022-7-9",
                "2022",
                "0000-01-01",
                "today",
                "",
            ]
        ),
        **dict.fromkeys(
            ["2022-07-09\n", " 2022-07-09", "2022-07-09 08:30", "2022-07-09 24:00:00"]
        ),
        **dict.fromkeys(
            ["2022-07-09 08:30:00Z", "2022-07-09 08:30:00.5", "２０２２-07-09"]
        ),
    },
    dates.names_impossible_february: {
        "2021-02-30": True,
        "SKU-02-31": True,
        "2021-02-29": False,
        "2021-04-31": False,
    },
    numbers.parse_price: {
        **{
            "$1,234.50": 1234.5,
            "₱99": 99.0,
            "-£5": 5.0,
            "€1.234,50": 1.2345,
            "$.5": 0.5,
            "1e3": 13.0,
        },
        **dict.fromkeys(["free", "$4.9.9", "$", ".", "", "9" * 400]),
    },
    numbers.parse_quantity: {
        "6pcs": 6.0,
        "x2.5kg": 2.5,
        "1,200": 1.0,
        "-3": 3.0,
        "4. boxes": 4.0,
        "none": None,
    },
    numbers.parse_arrival_days: {
        **{
            "12days": 12,
            "\t3 days ": 3,
            "2.7days": 2,
            "-2.7": -2,
            "+.5days": 0,
            "1days2": 12,
        },
        **dict.fromkeys(
            ["1day", "4Days", "1d", "3-5days", "days", "-", ".", "nan", "9" * 19]
        ),
    },
    numbers.parse_phone: {
        **{
            "(555) 010-2030": 5550102030,
            "007.12": 712,
            "555-0102 x9": 55501029,
            "0" * 30 + "1": 1,
        },
        **{"9223372036854775807": 2**63 - 1, "9223372036854775808": None, "none": None},
    },
    numbers.parse_discount: {
        "5%": 0.05,
        "10PCT": 0.1,
        "20 percent": 0.2,
        "10%%": 0.1,
        "0.5": 0.005,
        "half": None,
    },
    numbers.currency_of: {"5 € or $6": "€", "5": None},
    text.bank_name: {
        **{
            "northbank": "NORTH BANK",
            "River Bank": "RIVER BANK",
            "bankside": "BANKSIDE",
        },
        **{
            "Embankment": "EM BANKMENT",
            "caféBANK": "CAFÉ BANK",
            "abankbank": "A BANKBANK",
        },
    },
    text.strip: {"\t a  b\n\xa0": "a  b", "  ": ""},
    naming.table_name_of: {"Order Data-2021.v2.csv": "order_data_2021", ".hidden": ""},
    naming.merged_name_of: {
        "orders_2020_2021_cleaned": "orders_concat",
        "b2b_sales1_cleaned": "bb_sales_concat",
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_reading(spark, function):
    expected = {**CASES[function], None: None}
    rows = create_literal_df(spark, ([value] for value in expected), "value string")
    assert dict(rows.select("value", function("value")).collect()) == expected


def _plain_time(value: str) -> datetime:
    day, clock = re.fullmatch(
        r"(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})(?:[ T](\d\d:\d\d:\d\d))?", value
    ).groups()
    return datetime.strptime(
        f"{day} {clock or '0:0:0'}",
        ("%m/%d/%Y" if "/" in day else "%Y-%m-%d") + " %H:%M:%S",
    )


REFERENCE_PARSERS = {
    dates.parse_time: _plain_time,
    numbers.parse_price: lambda value: float(
        "".join(each for each in value if each in "0123456789.")
    ),
    numbers.parse_quantity: lambda value: float(re.search(r"\d+(\.\d+)?", value)[0]),
    numbers.parse_arrival_days: lambda value: int(
        Decimal(value.replace("days", "").strip())
    ),
}


@pytest.mark.parametrize(
    "function", REFERENCE_PARSERS, ids=lambda function: function.__name__
)
def test_random_texts_read_as_in_plain_python(spark, function):
    def plainly(value):
        try:
            return REFERENCE_PARSERS[function](value)
        except (ValueError, TypeError, AttributeError, ArithmeticError):
            return None

    chance = random.Random(5)
    parts = [
        *"0139.-+/ T$,\t\n",
        "days",
        "29",
        "2023-02-",
        "2024-02-",
        "2/29/",
        "2024",
        "1/1/1900",
        "23:59:",
        "60",
    ]
    texts = {
        "".join(chance.choices(parts, k=chance.randint(1, 4))) for _ in range(30_000)
    }
    found = create_literal_df(spark, ([each] for each in texts), "value string").select(
        "value", function("value")
    )
    assert dict(found.collect()) == {each: plainly(each) for each in texts}


def test_shortest_text(spark):
    expected = {
        3.0: "3",
        2.5: "2.5",
        -100.0: "-100",
        0.0: "0",
        12500000.5: "12500000.5",
        0.0005: "0.0005",
    }
    expected |= {
        -5e-5: "-0.00005",
        1.25e-30: f"0.{0:029}125",
        1e7: "10000000",
        1.5e40: f"15{0:039}",
        -0.0: "0",
    }
    rows = create_literal_df(spark, ([value] for value in expected), "value double")
    assert (
        dict(
            rows.select("value", numbers.format_plain_number(F.col("value"))).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("record", "fields"),
    [
        (
            '0\tCAMPAIGN7\tspring sale\t"fresh picks"\t10pct',
            ("CAMPAIGN7", "spring sale", "fresh picks", "10pct"),
        ),
        ("1\tCAMPAIGN8\tflash\t5%", ("CAMPAIGN8", "flash", None, "5%")),
        ('2\tCAMPAIGN9\tbig\t"50% off"\t5%', ("CAMPAIGN9", "big", "off", "50%")),
        ("3\tCAMPAIGN10\tloud 5PCT", ("CAMPAIGN10", "loud 5PCT", None, "5PCT")),
        ('4\t\t" our "best" "', (None, None, 'our "best"', None)),
        ('15% " "', (None, "%", "", None)),
        (None, (None, None, None, None)),
    ],
)
def test_campaign_fields(spark, record, fields):
    assert (
        tuple(
            create_literal_df(spark, [[record]], "record string")
            .select(extract_campaign_fields("record"))
            .first()
        )
        == fields
    )


def test_signatures_tell_apart_rows_that_read_alike(spark):
    rows = [
        ("a", "bc"),
        ("ab", "c"),
        (None, ""),
        ("", None),
        ("-", None),
        (None, "-"),
        ("1:a", ""),
        (None, None),
    ]
    signatures = create_literal_df(spark, rows, "a string, b string").selectExpr(
        text.row_signature_sql(["a", "b"])
    )
    assert signatures.distinct().count() == len(rows)
