"""Generate a small, fully synthetic test extract consisting mostly of edge cases.

Values are sampled from short lists, so ties, duplicates and near matches are common.
"""

from datetime import date, datetime, timedelta
from random import Random

from smeltery import schemas

INT_MAX, BIG_ID = 2**31 - 1, 2**40

IDS = [None, -1, 0, BIG_ID, *range(1, 26)]
CUSTOMER_NUMBERS = [
    None,
    "",
    " ",
    "kd1",
    " KD1",
    "KD2 ",
    "KDÉ",
    "kdé",
    *(f"KD{n}" for n in range(1, 20)),
]
NAMES = [
    None,
    "",
    " ",
    "Ann",
    "ann ",
    " Anne",
    "Änn",
    "\tAnn",
    "Ann\u00a0",
    "😀",
    "～",
    "x" * 60,
]
CODES = [None, "", "M", "m ", " s", "F", "f", "R ", "T", "Male", "M\r", "ſ", "X"]
ERP_IDS = [
    *CUSTOMER_NUMBERS,
    "NASKD1",
    "nasKD2",
    "KDNAS3",
    "NAS",
    "KD-1",
    "K-D-2",
    "KD–3",
    "-",
]
GENDERS = [
    None,
    "",
    "\r",
    "M",
    "F\r",
    "male \r",
    " FEMALE",
    "\r M",
    "M\n",
    "Fe\rmale",
    "U",
]
COUNTRIES = [
    None,
    "",
    " \r",
    "DE",
    "de \r",
    " US",
    "usa\r",
    "Germany",
    "Côte\r",
    "US\n",
    "\r DE",
]
CATEGORY_IDS = ["AA_AA", "AA_AA", "AA_BB", "BB_AA", "BB_BB", "aa_aa", "UN_US"]
CATEGORY_NAMES = [None, "Camp", "Camp ", "Ski"]
MAINTENANCE = [None, "No", "Yes \r", " y\r"]
PRODUCT_NUMBERS = [f"P{n}" for n in range(1, 9)]
COMPOSITE_PRODUCT_KEYS = [
    *(
        None,
        "",
        "AA",
        "AA-AA",
        "AA-AA-",
        " AA-AA-P1",
        "aa-aa-p1",
        "AA_AA_P1",
        "ZZ-ZZ-P2",
    ),
    *(
        f"{prefix}-P{n}"
        for n, prefix in enumerate(["AA-AA", "AA-BB", "BB-AA", "BB-BB"] * 2, 1)
    ),
]
SENTINELS = [date(1899, 12, 30), date(1900, 1, 1), date(1970, 1, 1), date(9999, 12, 31)]
SAMPLE_DATES = [
    None,
    *SENTINELS[1:3],
    date(2022, 1, 1),
    date(2023, 6, 1),
    date(2024, 2, 29),
]
SALES_DATES = [
    None,
    *SENTINELS,
    *(date(2022, 1, 8) + timedelta(days=n * 39) for n in range(30)),
]
BIRTHDATES = [
    *(None, date(1000, 1, 1), date(1923, 12, 31), date(1924, 1, 1), date(1970, 1, 1)),
    *(date(1980, 1, 2), date(2000, 2, 29), date(2025, 1, 1), date(2025, 1, 2)),
]
DELIVERY_TIMES = [
    datetime(2024, 11, *time) for time in [(1, 1), (2, 1), (3, 1), (3, 9), (6, 1)]
]
AMOUNTS = [(50, 2, 25), (7, 1, 7), (90, 3, 30)]
EDGE_CASE_NUMBERS = [None, 0, -7, 2, 25, 51, INT_MAX, -INT_MAX - 1]
GOOD_TEXT_IDS = ["1", " 2 ", "+3", "-1", "004"]
BAD_TEXT_IDS = [None, "", " ", "12.0", "1e1", "\t5", "6\n", "٧", "x", "9" * 19]
GOOD_TEXT_DATES = ["20241020", "20241026", "20241027", " 20240229 ", "20230601"]
BAD_TEXT_DATES = [
    *(
        None,
        "",
        "0",
        " 000 ",
        "00000101",
        "2024121",
        "20240230",
        "20241301",
        "20241000",
    ),
    *(
        "2024-12-16",
        "+2024101",
        "20241020\n",
        "18991231",
        "20500102",
        "15821010",
        "tbd",
    ),
]
BAD_ISO_DATES = ["2023-02-29", "2024-1-1", "0000-01-01", "2024-01-01T"]
FIELDS = {
    "string": [
        "",
        " ",
        "a",
        "KD1",
        '"q"',
        "x" * 50,
        "😀" * 50,
        "x" * 51,
        "20240101",
        "0",
        "\r",
    ],
    "date": ["", "2024-02-29", " 2024-01-01 ", *BAD_ISO_DATES],
    "integer": [
        "",
        "1",
        " -2 ",
        "+3",
        str(INT_MAX),
        str(INT_MAX + 1),
        "1.0",
        " ",
        "\t1",
    ],
    "long": ["", "1", " 2", "007", str(2**63 - 1), str(2**63), "-", "x"],
}


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def make_rows(count: int, *columns: list) -> list[tuple]:
        return add_duplicates([tuple(map(choice, columns)) for _ in range(count)])

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 8)

    def make_amounts() -> tuple:
        edge_case = (
            choice(EDGE_CASE_NUMBERS),
            choice(EDGE_CASE_NUMBERS[:-2]),
            choice(EDGE_CASE_NUMBERS),
        )
        return choice([*AMOUNTS, edge_case, edge_case])

    def make_sales(
        count: int, customer_ids: list, dates: list, *extra_cols: list
    ) -> list[tuple]:
        orders = [None, "", "so1", *(f"SO{n}" for n in range(count // 8))]
        products = [None, "", "p1", "P1 ", "NONE", *PRODUCT_NUMBERS * 2]
        rows = make_rows(count, orders, products, customer_ids, dates, dates, dates)
        return add_duplicates(
            [(*row, *make_amounts(), *map(choice, extra_cols)) for row in rows]
        )

    def make_line(feed: str) -> str:
        candidates = [
            FIELDS[column.dataType.typeName()] for column in schemas.FEEDS[feed]
        ]
        fields = [
            choice(values if rng.random() < 0.3 else values[:3])
            for values in candidates
        ]
        if feed == schemas.SALES:
            fields[3] = choice([*GOOD_TEXT_DATES, fields[3]])
        text = ",".join(fields)
        return choice([text] * 12 + ["", " ", text + ",", text[:3]]) + choice(
            ["", "\r", "\r", "\r\r"]
        )

    customer_cols = (CUSTOMER_NUMBERS, NAMES, NAMES, CODES, CODES, SAMPLE_DATES)
    product_cols = (
        COMPOSITE_PRODUCT_KEYS,
        NAMES,
        [None, 0, -5, 3, INT_MAX],
        CODES,
        SAMPLE_DATES,
        SAMPLE_DATES,
    )
    late_ids = [*IDS, *range(30, 36)]
    text_ids = [*GOOD_TEXT_IDS, *BAD_TEXT_IDS, *map(str, range(28, 38))]
    return {
        schemas.CUSTOMERS: make_rows(60, IDS, *customer_cols),
        schemas.PRODUCTS: make_rows(50, IDS, *product_cols),
        schemas.SALES: make_sales(400, late_ids, SALES_DATES),
        schemas.DEMOGRAPHICS: make_rows(35, ERP_IDS, BIRTHDATES, GENDERS),
        schemas.LOCATIONS: make_rows(35, ERP_IDS, COUNTRIES),
        schemas.CATEGORIES: [
            (id, choice(CATEGORY_NAMES), choice(NAMES), choice(MAINTENANCE))
            for id in CATEGORY_IDS
        ],
        schemas.CUSTOMER_DELIVERIES: make_rows(
            50, late_ids, *customer_cols, DELIVERY_TIMES
        ),
        schemas.PRODUCT_DELIVERIES: make_rows(
            25, late_ids, *product_cols, DELIVERY_TIMES
        ),
        schemas.SALES_DELIVERIES: make_sales(
            200, text_ids, GOOD_TEXT_DATES * 6 + BAD_TEXT_DATES, DELIVERY_TIMES
        ),
        schemas.FEED_LINES: [
            *(
                (f"{feed}.csv", feed, n, make_line(feed))
                for feed in schemas.FEEDS
                for n in range(1, 80)
            ),
            ("header_only.csv", schemas.LOCATIONS, 1, "cid,cntry"),
            ("other.csv", "other_feed", 2, "a,b"),
        ],
        schemas.DELETIONS: make_rows(
            12,
            *[late_ids + [None] * 30] * 2,
            [None, "SO1", "SO2", "SO30", "so3"],
            DELIVERY_TIMES,
        ),
    }
