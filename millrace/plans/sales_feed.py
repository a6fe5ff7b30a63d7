"""Schema of the store sales feed, shared by the batch job and the incremental load."""

from pyspark.sql import Column, DataFrame

from millrace.functions.parsing import decimal_text
from millrace.operators.columns import Field

# The feed's fields in file order: source header, column name, data type.
FIELDS = (
    Field("Row ID", "row_id", "bigint"),
    Field("Order ID", "order_id", "bigint"),
    Field("Order Date", "order_date", "date"),
    Field("Order Priority", "order_priority", "string"),
    Field("Order Quantity", "order_quantity", "int"),
    Field("Sales", "sales", "double"),
    Field("Discount", "discount", "double"),
    Field("Ship Mode", "ship_mode", "string"),
    Field("Profit", "profit", "double"),
    Field("Unit Price", "unit_price", "double"),
    Field("Shipping Cost", "shipping_cost", "double"),
    Field("Customer Name", "customer_name", "string"),
    Field("Province", "province", "string"),
    Field("Region", "region", "string"),
    Field("Customer Segment", "customer_segment", "string"),
    Field("Product Category", "product_category", "string"),
    Field("Product Sub-Category", "product_subcategory", "string"),
    Field("Product Name", "product_name", "string"),
    Field("Product Container", "product_container", "string"),
    Field("Product Base Margin", "product_base_margin", "double"),
    Field("Ship Date", "ship_date", "date"),
)
HEADERS = [field.header for field in FIELDS]
COLUMN_NAMES = [field.name for field in FIELDS]

# The staging and orders tables contain the fields up to and including the product name.
ORDER_FIELDS = FIELDS[: COLUMN_NAMES.index("product_name") + 1]

# Summed amounts are also kept as strings, because a double cannot represent every amount exactly.
EXACT_AMOUNT_COLUMNS = ["exact_sales", "exact_profit"]


def parse_exact_amounts(records: DataFrame) -> list[Column]:
    """Build the ``EXACT_AMOUNT_COLUMNS`` from string records that use either source headers or column names."""
    source_cols = (
        ["Sales", "Profit"] if "Sales" in records.columns else ["sales", "profit"]
    )
    return [
        decimal_text(source).alias(name)
        for source, name in zip(source_cols, EXACT_AMOUNT_COLUMNS, strict=True)
    ]
