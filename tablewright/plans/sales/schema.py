"""Definitions of the flat invoice line format and the five normalized sales tables."""

from tablewright.schema import Field, Table, declare, define_serial_table
from tablewright.sources.flat import FlatFormat
from tablewright.sources.tables import get_data_columns

SALES_FORMAT = FlatFormat(
    "sales", get_data_columns("raw_invoice_lines"), encoding="latin-1", by_position=True
)

STAGING = "ecommerce_raw"

COUNTRIES = Table(
    "countries",
    "The countries of the customers.",
    ("country_id",),
    (
        Field("country_id", "bigint"),
        Field("country_name", fits="varchar(100)", required=True, unique=True),
    ),
)
CUSTOMERS = Table(
    "customers",
    "Customers, each with the country on their first line.",
    ("customer_id",),
    (
        Field("customer_id", "bigint", fits="int"),
        Field("country_id", "bigint", required=True, parent=COUNTRIES.name),
    ),
)
PRODUCTS = Table(
    "products",
    "Products, each with its most frequent description.",
    ("stock_code",),
    (
        Field("stock_code", fits="varchar(20)"),
        Field("description", fits="varchar(255)"),
    ),
)
INVOICES = Table(
    "invoices",
    "Invoice headers, taken from each invoice's first line. A leading C marks a cancellation.",
    ("invoice_no",),
    (
        Field("invoice_no", fits="varchar(20)"),
        Field("customer_id", "bigint", required=True, parent=CUSTOMERS.name),
        Field("invoice_date", "timestamp_ntz", required=True),
    ),
)
ITEMS = define_serial_table(
    "invoice_items",
    "Invoice lines in source order, cancellations and repeats included.",
    "item_id",
    Field("invoice_no", fits="varchar(20)", required=True, parent=INVOICES.name),
    Field("stock_code", fits="varchar(20)", required=True, parent=PRODUCTS.name),
    Field("quantity", "bigint", fits="int", required=True),
    Field("unit_price", "double", fits="decimal(10,2)", required=True),
)

SALES = declare(COUNTRIES, CUSTOMERS, PRODUCTS, INVOICES, ITEMS)
