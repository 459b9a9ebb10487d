"""Definitions of all warehouse tables and their source extracts.

Schemas are declared here and never inferred. All columns are nullable, and keys are not enforced on
write: data quality checks validate them after a load.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, pairwise

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
LAYERS = (BRONZE, SILVER, GOLD)
AUDIT = "audit"
INBOUND = "inbound"

LOAD_TIMESTAMP_COLUMN = "dwh_create_date"
MAX_TEXT_WIDTH = 50


@dataclass(frozen=True)
class Table:
    """A table's location and schema. `key` lists the columns that upserts match on."""

    layer: str
    name: str
    schema: str
    key: tuple[str, ...] = ()
    format: str = "parquet"

    @property
    def types(self) -> dict[str, str]:
        depths = accumulate((char in "(<") - (char in ")>") for char in self.schema)
        commas = [
            index
            for index, depth in enumerate(depths)
            if self.schema[index] == "," and not depth
        ]
        fields = (
            self.schema[prev_end + 1 : end]
            for prev_end, end in pairwise([-1, *commas, len(self.schema)])
        )
        return dict(field.split(maxsplit=1) for field in fields)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def data_columns(self) -> list[str]:
        """All columns except the load timestamp."""
        return [name for name in self.types if name != LOAD_TIMESTAMP_COLUMN]

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


@dataclass(frozen=True)
class Extract:
    """A delimited source file: its path relative to the source directory, and its target bronze table."""

    path: str
    table: Table


_PERSON_SCHEMA = "cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string"
_CUSTOMER_SCHEMA = f"cst_id bigint, {_PERSON_SCHEMA}, cst_create_date date"
_RAW_PRODUCT_SCHEMA = (
    "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
    "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
)
_PRODUCT_SCHEMA = (
    "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, "
    "prd_start_dt date, prd_end_dt date"
)
_RAW_SALE_SCHEMA = (
    "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, "
    "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
)
_SALE_SCHEMA = (
    "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
    "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"
)
_DEMOGRAPHICS_SCHEMA = "cid string, bdate date, gen string"
_LOCATION_SCHEMA = "cid string, cntry string"
_CATEGORY = "id string, cat string, subcat string, maintenance string"
_LOAD_TIMESTAMP = f"{LOAD_TIMESTAMP_COLUMN} timestamp_ntz"
_BATCH_DATE = "batch_date date"
_TOTAL_COLUMNS = "n_lines bigint, amount bigint"

# Bronze: typed but otherwise unmodified source data.
RAW_CUSTOMERS = Table(BRONZE, "crm_cust_info", _CUSTOMER_SCHEMA)
RAW_PRODUCTS = Table(BRONZE, "crm_prd_info", _RAW_PRODUCT_SCHEMA)
RAW_SALES = Table(BRONZE, "crm_sales_details", _RAW_SALE_SCHEMA)
RAW_DEMOGRAPHICS = Table(BRONZE, "erp_cust_az12", _DEMOGRAPHICS_SCHEMA)
RAW_LOCATIONS = Table(BRONZE, "erp_loc_a101", _LOCATION_SCHEMA)
RAW_CATEGORIES = Table(BRONZE, "erp_px_cat_g1v2", _CATEGORY)
BRONZE_TABLES = (
    RAW_CUSTOMERS,
    RAW_PRODUCTS,
    RAW_SALES,
    RAW_DEMOGRAPHICS,
    RAW_LOCATIONS,
    RAW_CATEGORIES,
)

# CRM and ERP source files, in load order.
EXTRACTS = (
    Extract("crm/cust_info.csv", RAW_CUSTOMERS),
    Extract("crm/prd_info.csv", RAW_PRODUCTS),
    Extract("crm/sales_details.csv", RAW_SALES),
    Extract("erp/CUST_AZ12.csv", RAW_DEMOGRAPHICS),
    Extract("erp/LOC_A101.csv", RAW_LOCATIONS),
    Extract("erp/PX_CAT_G1V2.csv", RAW_CATEGORIES),
)
EXTRACT_BY_TABLE = {extract.table: extract for extract in EXTRACTS}

# Silver: cleaned data with a load timestamp.
CUSTOMERS = Table(SILVER, "crm_cust_info", f"{_CUSTOMER_SCHEMA}, {_LOAD_TIMESTAMP}")
PRODUCTS = Table(SILVER, "crm_prd_info", f"{_PRODUCT_SCHEMA}, {_LOAD_TIMESTAMP}")
SALES = Table(SILVER, "crm_sales_details", f"{_SALE_SCHEMA}, {_LOAD_TIMESTAMP}")
DEMOGRAPHICS = Table(
    SILVER, "erp_cust_az12", f"{_DEMOGRAPHICS_SCHEMA}, {_LOAD_TIMESTAMP}"
)
LOCATIONS = Table(SILVER, "erp_loc_a101", f"{_LOCATION_SCHEMA}, {_LOAD_TIMESTAMP}")
CATEGORIES = Table(SILVER, "erp_px_cat_g1v2", f"{_CATEGORY}, {_LOAD_TIMESTAMP}")
SILVER_TABLES = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)
SILVER_TO_BRONZE = dict(zip(SILVER_TABLES, BRONZE_TABLES))

# Gold: the star schema.
DIM_CUSTOMERS = Table(
    GOLD,
    "dim_customers",
    "customer_sk bigint, cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_create_date date, gender string, birth_date date, country string",
    key=("cst_id",),
)
DIM_PRODUCTS = Table(
    GOLD,
    "dim_products",
    f"product_sk bigint, {_PRODUCT_SCHEMA}, cat string, subcat string, maintenance string, is_current boolean",
    key=("prd_key",),
)
FACT_SALES = Table(
    GOLD,
    "fact_sales",
    f"{_SALE_SCHEMA}, customer_sk bigint, product_sk bigint, cost bigint",
    key=("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt"),
)
STAR_TABLES = (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES)
CUSTOMER_HISTORY = Table(
    GOLD,
    "customer_history",
    f"cst_id bigint, {_PERSON_SCHEMA}, valid_from date, valid_to date",
)
CUSTOMER_MASTER = Table(
    GOLD,
    "customer_master",
    "master_id bigint, n_ids bigint, cst_firstname string, cst_lastname string, cst_marital_status string, "
    "gender string, birth_date date, country string",
)
MASTER_IDS = Table(GOLD, "customer_master_ids", "cst_id bigint, master_id bigint")
GOLD_TABLES = (*STAR_TABLES, CUSTOMER_HISTORY, CUSTOMER_MASTER, MASTER_IDS)

# Tables updated incrementally by batch or streaming jobs. Raw values are kept for history ordering and quality checks.
_PRODUCT_VERSION = (
    f"{_PRODUCT_SCHEMA}, {_BATCH_DATE}, history_key string, raw_prd_key string, raw_prd_cost int, raw_prd_line string, "
    "raw_prd_start_dt timestamp_ntz, raw_prd_end_dt timestamp_ntz"
)
MERGED_CUSTOMERS = Table(
    SILVER, "merged_customers", f"{_CUSTOMER_SCHEMA}, {_BATCH_DATE}", key=("cst_id",)
)
MERGED_PRODUCTS = Table(
    SILVER, "merged_products", _PRODUCT_VERSION, key=("history_key",)
)
MERGED_SALES = Table(
    SILVER,
    "merged_sales",
    f"{_SALE_SCHEMA}, {_BATCH_DATE}, order_key string, raw_sls_order_dt int, raw_sls_ship_dt int, raw_sls_due_dt int, "
    "raw_sls_sales int, raw_sls_price int",
    key=("order_key",),
)
LIVE_CUSTOMERS = Table(
    SILVER, "live_customers", f"{_CUSTOMER_SCHEMA}, n_records bigint", key=("cst_id",)
)
LIVE_PRODUCTS = Table(SILVER, "live_products", _PRODUCT_VERSION, key=("history_key",))
CUSTOMER_KEYS = Table(
    GOLD,
    "customer_keys",
    "cst_id bigint, customer_sk bigint, first_round int, record_round int, status string",
    key=("cst_id",),
)
DAILY_SALES = Table(
    GOLD, "daily_sales", f"order_date date, {_TOTAL_COLUMNS}", key=("order_date",)
)
COUNTRY_SALES = Table(
    GOLD,
    "country_sales",
    f"order_date date, country string, {_TOTAL_COLUMNS}",
    key=("order_date", "country"),
)
MAINTAINED_TABLES = (
    MERGED_CUSTOMERS,
    MERGED_PRODUCTS,
    MERGED_SALES,
    LIVE_CUSTOMERS,
    LIVE_PRODUCTS,
    CUSTOMER_KEYS,
    DAILY_SALES,
    COUNTRY_SALES,
)

# Audit: rejected and quarantined records, and job run metadata.
LOAD_LOG = Table(
    AUDIT,
    "load_log",
    "run int, attempt int, step int, layer string, table_name string, status string, row_count bigint, "
    "rejected bigint, seconds double, as_of timestamp_ntz, bad_file_id bigint, bad_line_no bigint, "
    "error_message string, error_code string, error_state string, input_rows bigint, unlinked bigint",
    format="json",
)
LOAD_PLANS = Table(
    AUDIT,
    "load_plans",
    "run int, tables array<string>, as_of timestamp_ntz, source string, max_rejects bigint, reads_elsewhere boolean",
    format="json",
)
WEEKLY_LOG = Table(
    AUDIT,
    "weekly_log",
    f"{_BATCH_DATE}, stage string, name string, status string, n_rows bigint, amount bigint, cost bigint",
    format="json",
)
PUBLICATIONS = Table(
    AUDIT,
    "publications",
    "table_name string, staged_rows bigint, findings bigint, published boolean, visible_rows bigint, "
    "staged_path string, as_of timestamp_ntz",
    format="json",
)
REJECTS = Table(
    AUDIT,
    "rejects",
    "source_path string, file_id bigint, line_no bigint, reason string, column_name string, "
    "line_text string, source_file string",
)
INGESTED_FILES = Table(
    AUDIT,
    "ingested_files",
    "table_name string, file_id bigint, source_file string, row_count bigint, rejected bigint",
)
CUSTOMER_DISCARDS = Table(
    AUDIT,
    "customer_discards",
    f"{_CUSTOMER_SCHEMA}, reason string, kept_create_date date",
)
CUSTOMER_CHANGES = Table(
    AUDIT,
    "customer_changes",
    f"cst_id bigint, change_type string, changed_columns array<string>, {_PERSON_SCHEMA}, cst_create_date date",
)
ACCEPTED_SALES = Table(AUDIT, "accepted_sales", f"{_SALE_SCHEMA}, {_LOAD_TIMESTAMP}")
QUARANTINED_SALES = Table(
    AUDIT,
    "quarantined_sales",
    f"{_SALE_SCHEMA}, bad_due_date boolean, bad_date_order boolean, bad_amounts boolean",
)
WEEKLY_QUALITY = Table(
    AUDIT,
    "weekly_quality",
    "week_start date, n_lines bigint, n_bad_due_date bigint, n_bad_date_order bigint, n_bad_amounts bigint, "
    "n_bad bigint, bad_share double",
)
DAILY_SALES_LEDGER = Table(
    AUDIT,
    "daily_sales_ledger",
    f"order_key string, {_BATCH_DATE}, order_date date, {_TOTAL_COLUMNS}",
)
DAILY_SALES_LOG = Table(
    AUDIT,
    "daily_sales_log",
    f"{_BATCH_DATE}, order_date date, {_TOTAL_COLUMNS}, line_change bigint, amount_change bigint",
)
COUNTRY_SALES_LEDGER = Table(
    AUDIT,
    "country_sales_ledger",
    f"order_key string, {_BATCH_DATE}, order_date date, country string, {_TOTAL_COLUMNS}",
)
AUDIT_TABLES = (
    LOAD_LOG,
    LOAD_PLANS,
    WEEKLY_LOG,
    PUBLICATIONS,
    REJECTS,
    INGESTED_FILES,
    CUSTOMER_DISCARDS,
    CUSTOMER_CHANGES,
    ACCEPTED_SALES,
    QUARANTINED_SALES,
    WEEKLY_QUALITY,
    DAILY_SALES_LEDGER,
    DAILY_SALES_LOG,
    COUNTRY_SALES_LEDGER,
)

WAREHOUSE_TABLES = (
    BRONZE_TABLES + SILVER_TABLES + GOLD_TABLES + MAINTAINED_TABLES + AUDIT_TABLES
)

# Inbound: typed feeds that are read by jobs but not stored in the warehouse.
CUSTOMER_BATCHES = Table(
    INBOUND, "crm_cust_delta", f"{_CUSTOMER_SCHEMA}, {_BATCH_DATE}"
)
PRODUCT_BATCHES = Table(
    INBOUND, "crm_prd_delta", f"{_RAW_PRODUCT_SCHEMA}, {_BATCH_DATE}"
)
SALES_BATCHES = Table(INBOUND, "crm_sales_delta", f"{_RAW_SALE_SCHEMA}, {_BATCH_DATE}")
NEXT_CUSTOMERS = Table(INBOUND, "crm_cust_next", _CUSTOMER_SCHEMA)
LINE_ARCHIVE = Table(
    INBOUND,
    "extract_lines",
    "file_id bigint, line_no bigint, source_path string, line_text string",
)
INBOUND_TABLES = (
    CUSTOMER_BATCHES,
    PRODUCT_BATCHES,
    SALES_BATCHES,
    NEXT_CUSTOMERS,
    LINE_ARCHIVE,
)
