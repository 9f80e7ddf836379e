"""Table names and explicit schemas. Schemas are never inferred from data."""

from datetime import datetime

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Used as the current time when no run time is given, so that results are reproducible.
DEFAULT_RUN_TIME = datetime(2025, 1, 1)

# Maximum length, in characters, of a text field in a source file.
MAX_TEXT_LENGTH = 50

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
CATEGORIES = "erp_px_cat_g1v2"
LOCATIONS = "erp_loc_a101"

CUSTOMER_DELIVERIES = "crm_cust_delta"
PRODUCT_DELIVERIES = "crm_prd_delta"
SALES_DELIVERIES = "crm_sales_staging"
DELETIONS = "crm_deletions"
FEED_LINES = "feed_lines"

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"

LOAD_TIMESTAMP = "dwh_create_date"
DELIVERED_AT = "delivered_at"

_INT = IntegerType()
_BIGINT = LongType()
_TEXT = StringType()
_DATE, _TIMESTAMP = DateType(), TimestampNTZType()


def _build_schema(*base_fields: StructField, **column_types: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(*column) for column in column_types.items())]
    )


# Bronze table schemas, in load order.
BRONZE = {
    CUSTOMERS: _build_schema(
        cst_id=_BIGINT,
        cst_key=_TEXT,
        cst_firstname=_TEXT,
        cst_lastname=_TEXT,
        cst_marital_status=_TEXT,
        cst_gndr=_TEXT,
        cst_created_date=_DATE,
    ),
    PRODUCTS: _build_schema(
        prd_id=_BIGINT,
        prd_key=_TEXT,
        prd_nm=_TEXT,
        prd_cost=_INT,
        prd_line=_TEXT,
        prd_start_dt=_DATE,
        prd_end_dt=_DATE,
    ),
    SALES: _build_schema(
        sls_ord_num=_TEXT,
        sls_prd_key=_TEXT,
        sls_cust_id=_BIGINT,
        sls_order_dt=_DATE,
        sls_ship_dt=_DATE,
        sls_due_dt=_DATE,
        sls_sales=_INT,
        sls_quantity=_INT,
        sls_price=_INT,
    ),
    DEMOGRAPHICS: _build_schema(cid=_TEXT, bdate=_DATE, gen=_TEXT),
    CATEGORIES: _build_schema(id=_TEXT, cat=_TEXT, subcat=_TEXT, maintenance=_TEXT),
    LOCATIONS: _build_schema(cid=_TEXT, cntry=_TEXT),
}


def _override_types(schema: StructType, **overrides: DataType) -> StructType:
    return _build_schema(
        **{field.name: overrides.get(field.name, field.dataType) for field in schema}
    )


# Sales arrive with an unreliable customer ID and yyyyMMdd dates, so these are read as strings.
STAGED_SALES = _override_types(
    BRONZE[SALES],
    sls_cust_id=_TEXT,
    sls_order_dt=_TEXT,
    sls_ship_dt=_TEXT,
    sls_due_dt=_TEXT,
)

# CSV schema of each feed.
FEEDS = {**BRONZE, SALES: STAGED_SALES}

# Incremental inputs between full extracts: nightly batches, and source files as one row per line.
INCREMENTAL_SCHEMAS = {
    CUSTOMER_DELIVERIES: _build_schema(*BRONZE[CUSTOMERS], delivered_at=_TIMESTAMP),
    PRODUCT_DELIVERIES: _build_schema(*BRONZE[PRODUCTS], delivered_at=_TIMESTAMP),
    SALES_DELIVERIES: _build_schema(*STAGED_SALES, delivered_at=_TIMESTAMP),
    DELETIONS: _build_schema(
        cst_id=_BIGINT, prd_id=_BIGINT, sls_ord_num=_TEXT, delivered_at=_TIMESTAMP
    ),
    FEED_LINES: _build_schema(
        file_name=_TEXT, feed=_TEXT, line_no=_BIGINT, line_text=_TEXT
    ),
}

_CLEANSED = {
    **BRONZE,
    PRODUCTS: _build_schema(
        BRONZE[PRODUCTS][0], StructField("cat_id", _TEXT), *BRONZE[PRODUCTS][1:]
    ),
    SALES: _override_types(BRONZE[SALES], sls_sales=_BIGINT, sls_price=_BIGINT),
}

SILVER = {
    name: _build_schema(*schema, dwh_create_date=_TIMESTAMP)
    for name, schema in _CLEANSED.items()
}

GOLD = {
    DIM_CUSTOMERS: _build_schema(
        customer_key=_BIGINT,
        customer_id=_BIGINT,
        customer_number=_TEXT,
        first_name=_TEXT,
        last_name=_TEXT,
        country=_TEXT,
        marital_status=_TEXT,
        gender=_TEXT,
        birthdate=_DATE,
        create_date=_DATE,
    ),
    DIM_PRODUCTS: _build_schema(
        product_key=_BIGINT,
        product_id=_BIGINT,
        product_number=_TEXT,
        product_name=_TEXT,
        category_id=_TEXT,
        category=_TEXT,
        subcategory=_TEXT,
        maintenance=_TEXT,
        cost=_INT,
        product_line=_TEXT,
        start_date=_DATE,
    ),
    FACT_SALES: _build_schema(
        order_number=_TEXT,
        product_key=_BIGINT,
        customer_key=_BIGINT,
        order_date=_DATE,
        shipping_date=_DATE,
        due_date=_DATE,
        sales_amount=_BIGINT,
        quantity=_INT,
        price=_BIGINT,
    ),
}
