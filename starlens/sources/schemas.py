"""Explicit schemas for all inputs and outputs. Schema inference is never used."""

from typing import NamedTuple


class Field(NamedTuple):
    """A column definition. ``label`` is its JSON key or CSV header, if different from ``name``."""

    name: str
    type: str
    label: str | None = None
    optional: bool = False


class Table:
    """A table schema: a name and an ordered list of columns."""

    def __init__(self, name: str, *fields: Field):
        self.name = name
        self.fields = fields
        self.columns = [field.name for field in fields]
        self.labels = [field.label or field.name for field in fields]
        self.required = [field for field in fields if not field.optional]
        self.text_columns = [field.name for field in fields if field.type == "string"]
        self.ddl = ", ".join(f"{field.name} {field.type}" for field in fields)


# A record's position in its export. Determines which duplicate is kept and orders the fact keys.
SOURCE_ORDER = "source_order"

# Record schemas for the two JSON exports.
SALES_RECORD = Table(
    "sales",
    Field("product_key", "bigint", "ProductKey"),
    Field("product_name", "string", "Product Name"),
    Field("brand", "string", "Brand"),
    Field("color", "string", "Color", optional=True),
    Field("subcategory", "string", "Subcategory"),
    Field("category", "string", "Category"),
    Field("customer_key", "bigint", "CustomerKey"),
    Field("customer_code", "string", "Customer Code"),
    Field("customer_name", "string", "Name"),
    Field("education", "string", "Education"),
    Field("occupation", "string", "Occupation"),
    Field("continent", "string", "Continent"),
    Field("city", "string", "City"),
    Field("state_name", "string", "State"),
    Field("country_region", "string", "CountryRegion"),
    Field("order_date", "string", "OrderDate"),
    Field("quantity", "double", "Quantity"),
    Field("net_price", "double", "Net Price"),
)
FORECAST_RECORD = Table(
    "forecast",
    Field("country_region", "string", "CountryRegion"),
    Field("brand", "string", "Brand"),
    Field("forecast", "double", "Forecast"),
    Field("forecast_year", "int", "Year"),
)

# The landing tables.
SALES_EXPORT = Table(
    "sales_export", Field(SOURCE_ORDER, "bigint"), *SALES_RECORD.fields
)
FORECAST_EXPORT = Table(
    "forecast_export", Field(SOURCE_ORDER, "bigint"), *FORECAST_RECORD.fields
)
EXPORT_FILES = Table(
    "export_files",
    Field("file_id", "bigint"),
    Field("delivery_id", "bigint"),
    Field("dataset", "string"),
    Field("file_path", "string"),
    Field("landed_at", "timestamp"),
    Field("file_text", "string"),
)
ORDER_LINE_FEED = Table(
    "order_line_feed",
    Field("message_id", "bigint"),
    Field("order_line_id", "bigint"),
    Field("changed_at", "timestamp"),
    Field("received_at", "timestamp"),
    Field("is_cancelled", "boolean"),
    Field("product_key", "bigint"),
    Field("customer_key", "bigint"),
    Field("order_date", "string"),
    Field("quantity", "double"),
    Field("net_price", "double"),
)

# The seven tables of a star schema, keyed by role.
Layout = dict[str, Table]

# The star schema built by a load, with the CSV headers that BI models expect.
MODEL: Layout = {
    "date": Table(
        "dim_date",
        Field("date_key", "bigint", "DateKey"),
        Field("calendar_date", "date", "Date"),
        Field("calendar_year", "int", "Year"),
        Field("quarter_number", "int", "Quarter"),
        Field("quarter_name", "string", "QuarterName"),
        Field("month_number", "int", "Month"),
        Field("month_name", "string", "MonthName"),
        Field("month_short", "string", "MonthShort"),
        Field("year_month", "string", "YearMonth"),
        Field("day_number", "int", "Day"),
        Field("day_name", "string", "DayName"),
        Field("weekday_number", "int", "WeekdayNum"),
        Field("is_weekend", "boolean", "IsWeekend"),
    ),
    "product": Table(
        "dim_product",
        Field("product_key", "bigint", "ProductKey"),
        Field("product_name", "string", "ProductName"),
        Field("brand", "string", "Brand"),
        Field("category", "string", "Category"),
        Field("subcategory", "string", "Subcategory"),
    ),
    "customer": Table(
        "dim_customer",
        Field("customer_key", "bigint", "CustomerKey"),
        Field("customer_code", "string", "CustomerCode"),
        Field("customer_name", "string", "Name"),
        Field("education", "string", "Education"),
        Field("occupation", "string", "Occupation"),
        Field("continent", "string", "Continent"),
        Field("city", "string", "City"),
        Field("state_name", "string", "State"),
        Field("country_region", "string", "CountryRegion"),
    ),
    "geography": Table(
        "dim_geography",
        Field("geography_key", "bigint", "GeographyKey"),
        Field("continent", "string", "Continent"),
        Field("country_region", "string", "CountryRegion"),
    ),
    "brand": Table(
        "dim_brand",
        Field("brand_key", "bigint", "BrandKey"),
        Field("brand", "string", "Brand"),
    ),
    "sales": Table(
        "fact_sales",
        Field("sales_key", "bigint", "SalesKey"),
        Field("date_key", "bigint", "DateKey"),
        Field("product_key", "bigint", "ProductKey"),
        Field("customer_key", "bigint", "CustomerKey"),
        Field("quantity", "bigint", "Quantity"),
        Field("net_price", "double", "NetPrice"),
        Field("sales_amount", "decimal(18,2)", "SalesAmount"),
    ),
    "forecast": Table(
        "fact_forecast",
        Field("forecast_key", "bigint", "ForecastKey"),
        Field("forecast_year", "int", "Year"),
        Field("geography_key", "bigint", "GeographyKey"),
        Field("brand_key", "bigint", "BrandKey"),
        Field("forecast", "decimal(18,2)", "Forecast"),
    ),
}

# The data mart: the same tables without labels, and a date dimension with only a key and a date.
MART: Layout = {
    role: Table(
        f"mart_{role}", *(Field(field.name, field.type) for field in table.fields)
    )
    for role, table in MODEL.items()
} | {
    "date": Table(
        "mart_date", Field("date_key", "bigint"), Field("calendar_date", "date")
    )
}

# Sales lines that reference the mart's dimensions but have not been validated yet.
STAGED_SALES = Table("staged_sales", *MART["sales"].fields)

PRODUCT_ATTRIBUTES = tuple(MODEL["product"].columns[1:])
CUSTOMER_ATTRIBUTES = tuple(MODEL["customer"].columns[1:])
DEMOGRAPHICS = ("customer_name", "education", "occupation")
