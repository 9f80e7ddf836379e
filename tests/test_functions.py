"""Edge case tests for each cleansing rule. The malformed values are synthetic."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, IntegerType, LongType

from smeltery.functions import amounts, codes, convert, dates, keys, text
from smeltery.session import create_child_session

TODAY = date(2025, 1, 1)

TEXT_RULES = {
    "strip_carriage_return": (
        text.strip_carriage_return,
        {"Yes\r": "Yes", " Yes \r": "Yes "},
    ),
    "has_outer_spaces": (
        text.has_outer_spaces,
        {" ": True, "a ": True, "\ta": False, "": False},
    ),
    "classify_line_breaks": (
        text.classify_line_breaks,
        {"a\n\r": "Has CR", "a\n": "Has LF", "a": "Clean", None: "Clean"},
    ),
    "marital_status": (
        codes.decode_marital_status,
        {" m": "Married", "S": "Single", "X": "N/A", "ſ": "N/A", None: "N/A"},
    ),
    "crm_gender": (codes.decode_gender, {"f ": "Female", "Male": "N/A", "M\r": "N/A"}),
    "product_line": (
        codes.decode_product_line,
        {"S ": "Other Sales", "t": "Touring", None: "N/A"},
    ),
    "erp_gender": (
        codes.standardize_gender,
        {
            "M \r": "Male",
            "female": "Female",
            "\r M": "N/A",
            "M\n": "N/A",
            "": "N/A",
            None: "N/A",
        },
    ),
    "country": (
        codes.standardize_country,
        {
            "DE": "Germany",
            " us": "United States",
            "\r": "N/A",
            None: "N/A",
            "Germany": None,
        },
    ),
    "country_kept": (
        partial(codes.standardize_country, keep_unmapped=True),
        {"usa\r": "United States", " Côte \r": "Côte", None: "N/A"},
    ),
    "category_id": (
        keys.extract_category_id,
        {"CP-TN-P4K-7": "CP_TN", "AB": "AB", None: None},
    ),
    "product_number": (
        keys.extract_product_number,
        {"CP-TN-P4K-7 ": "P4K-7 ", "AB": ""},
    ),
    "key_prefix": (
        keys.strip_key_prefix,
        {
            "NASKD1": "KD1",
            "nasKD1": "KD1",
            "KD1": "KD1",
            "KDNAS1": "AS1",
            "NAſKD": "NAſKD",
        },
    ),
    "key_separators": (keys.remove_key_separators, {"K-D-1": "KD1", "KD–1": "KD–1"}),
    "long": (
        partial(convert.safe_cast, target=LongType()),
        {
            " +12 ": 12,
            "-007": -7,
            "1.5": None,
            "\t1": None,
            "1\n": None,
            str(2**63): None,
        },
    ),
    "int": (
        partial(convert.safe_cast, target=IntegerType()),
        {str(-(2**31)): -(2**31), str(2**31): None, "": None},
    ),
    "iso_date": (
        partial(convert.safe_cast, target=DateType()),
        {" 2024-02-29 ": date(2024, 2, 29)}
        | dict.fromkeys(["2023-02-29", "2024-1-5", "0000-01-01"]),
    ),
    "compact_date": (
        convert.parse_compact_date,
        {" 20240229 ": date(2024, 2, 29), "99991231": date.max, "00010101": date.min}
        | dict.fromkeys(
            ["0", "2024121", "19000229", "20241301", "20240100", "00000101", "tbd"]
        ),
    ),
    "bad_compact_date": (
        dates.is_bad_compact_date,
        {"20240230": False, "20500101": False, "20500102": True, "": True, None: False},
    ),
}

DATE_RULES = {
    "future": (
        partial(dates.null_future_date, today=TODAY),
        {TODAY: TODAY, date(2025, 1, 2): None, date(1916, 2, 10): date(1916, 2, 10)},
    ),
    "order_date": (
        dates.derive_order_date,
        {date(2024, 3, 7): date(2024, 2, 29), None: None},
    ),
    "age": (
        partial(dates.age_on, today=date(2025, 2, 28)),
        {date(2000, 2, 28): 25, date(2000, 2, 29): 24, None: None},
    ),
    "storage_month": (
        dates.storage_month,
        {date(2024, 3, 7): 202403, date.max: 0, None: 0},
    ),
}

# (raw amount, quantity, raw price, repaired amount, repaired price, inconsistent after repair)
REPAIR_CASES = [
    (50, 2, 25, 50, 25, False),
    (None, 2, 25, 50, 25, False),
    (-50, 2, 25, 50, 25, False),
    (40, 2, 25, 50, 25, False),
    (50, 2, None, 50, 25, False),
    (50, 2, -25, 50, 25, False),
    (40, 2, -25, 50, 20, True),
    (50, 2, 0, 0, 25, True),
    (51, 2, None, 51, 25, True),
    (50, 0, None, 50, None, True),
    (None, 2, None, None, None, True),
    (-7, 2, None, None, -3, True),
    (50, None, 25, 50, 25, True),
    (1, 2**30, 2**30, 2**60, 2**30, False),
    (-(2**31), -1, -(2**31), -(2**31), 2**31, True),
]


def apply_rule(spark, rule, inputs, input_type):
    df = spark.tvf.explode(lit(list(inputs)).cast(f"array<{input_type}>"))
    return dict(zip(inputs, df.select(rule(col("col"))).toArrow()[0].to_pylist()))


@pytest.mark.parametrize(("rule", "expected"), TEXT_RULES.values(), ids=TEXT_RULES)
def test_text_rule(spark, rule, expected):
    assert apply_rule(spark, rule, expected, "string") == expected


@pytest.mark.parametrize(("rule", "expected"), DATE_RULES.values(), ids=DATE_RULES)
def test_date_rule(spark, rule, expected):
    assert apply_rule(spark, rule, expected, "date") == expected


def test_parse_compact_date_matches_python_parser(spark):
    month_days_df = spark.range(2023_0000, 2025_0000)
    february_29_df = spark.range(229, 10**8, step=10**4)
    df = month_days_df.union(february_29_df).selectExpr("lpad(id, 8, '0') AS text")
    for date_str, parsed in df.select(
        "*", convert.parse_compact_date(col("text"))
    ).collect():
        try:
            expected = date.fromisoformat(date_str)
        except ValueError:
            expected = None
        assert parsed == expected


def test_conversions_ignore_ansi_mode_and_time_zone(spark):
    # This time zone skipped 2011-12-30 entirely.
    settings = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    rule, expected = TEXT_RULES["compact_date"]
    expected = expected | {"20111230": date(2011, 12, 30)}
    assert (
        apply_rule(create_child_session(spark, settings), rule, expected, "string")
        == expected
    )


def test_amount_repairs_use_raw_values(spark):
    inputs = [row[:3] for row in REPAIR_CASES]
    df = spark.createDataFrame(inputs, "amount int, quantity int, price int")
    raw_cols = [col(name) for name in df.columns]
    amount = amounts.repair_sales(*raw_cols)
    price = amounts.repair_price(*raw_cols)
    is_inconsistent = amounts.is_inconsistent_sale(amount, raw_cols[1], price)
    assert (
        df.select(*raw_cols, amount, price, is_inconsistent).collect() == REPAIR_CASES
    )
