"""Explicit schemas for the raw deliveries and the warehouse tables.

Raw cells keep the text they arrived with wherever the source is text; the
readers in ``martwise.sources`` type them without ever failing a job.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

PRICE = DecimalType(10, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


# Raw customer master delivery, one row per CSV line.
CUSTOMER_MASTER = _schema(
    ("file_name", StringType(), False),
    ("row_idx", LongType(), False),
    ("customer_id", LongType(), True),
    ("gender", StringType(), True),
    ("age", StringType(), True),
    ("occupation", IntegerType(), True),
    ("city_category", StringType(), True),
    ("stay_in_current_city_years", StringType(), True),
    ("marital_status", IntegerType(), True),
    ("received_at", TimestampType(), False),
)

# Raw product master delivery; store and supplier ride on every product line.
PRODUCT_MASTER = _schema(
    ("file_name", StringType(), False),
    ("row_idx", LongType(), False),
    ("product_id", StringType(), True),
    ("product_category", StringType(), True),
    ("price", PRICE, True),
    ("store_id", LongType(), True),
    ("supplier_id", LongType(), True),
    ("store_name", StringType(), True),
    ("supplier_name", StringType(), True),
    ("received_at", TimestampType(), False),
)

# Raw transaction feed line.
PURCHASE_FEED = _schema(
    ("file_name", StringType(), False),
    ("row_idx", LongType(), False),
    ("order_id", LongType(), True),
    ("customer_id", LongType(), True),
    ("product_id", StringType(), True),
    ("quantity", StringType(), True),
    ("order_date", StringType(), True),
    ("landed_at", TimestampType(), False),
)

# Header layouts of the CSV deliveries as producers write them. The first,
# unnamed column is the line's index inside its file.
CUSTOMER_CSV = _schema(
    ("row_idx", LongType(), True),
    ("Customer_ID", StringType(), True),
    ("Gender", StringType(), True),
    ("Age", StringType(), True),
    ("Occupation", StringType(), True),
    ("City_Category", StringType(), True),
    ("Stay_In_Current_City_Years", StringType(), True),
    ("Marital_Status", StringType(), True),
)
PRODUCT_CSV = _schema(
    ("row_idx", LongType(), True),
    ("Product_ID", StringType(), True),
    ("Product_Category", StringType(), True),
    ("price$", StringType(), True),
    ("storeID", StringType(), True),
    ("supplierID", StringType(), True),
    ("storeName", StringType(), True),
    ("supplierName", StringType(), True),
)
TRANSACTION_CSV = _schema(
    ("row_idx", LongType(), True),
    ("orderID", StringType(), True),
    ("Customer_ID", StringType(), True),
    ("Product_ID", StringType(), True),
    ("quantity", StringType(), True),
    ("date", StringType(), True),
)

VALIDITY = (
    ("valid_from", TimestampType(), True),
    ("valid_to", TimestampType(), True),
    ("is_current", BooleanType(), True),
)

DIM_CUSTOMER = _schema(
    ("id", LongType(), False),
    ("gender", StringType(), True),
    ("age", StringType(), True),
    ("occupation", IntegerType(), True),
    ("city_category", StringType(), True),
    ("stay_in_current_city_years", IntegerType(), True),
    ("marital_status", BooleanType(), True),
)
DIM_PRODUCT = _schema(
    ("id", StringType(), False),
    ("product_category", StringType(), True),
    ("price", PRICE, True),
    ("supplier_id", LongType(), True),
    ("store_id", LongType(), True),
)
DIM_STORE = _schema(("id", LongType(), False), ("store_name", StringType(), True))
DIM_SUPPLIER = _schema(("id", LongType(), False), ("supp_name", StringType(), True))

# The 22 columns of the denormalised fact table, in order.
FACT_COLUMNS = [
    "id", "customer_id", "product_id", "store_id", "supplier_id", "date", "quantity",
    "gender", "age", "occupation", "city_category", "stay_in_current_city_years",
    "marital_status", "product_category", "price", "day", "month", "quarter", "year",
    "is_weekend", "supp_name", "store_name",
]

FACT = _schema(
    ("id", LongType(), False),
    ("customer_id", LongType(), True),
    ("product_id", StringType(), True),
    ("store_id", LongType(), True),
    ("supplier_id", LongType(), True),
    ("date", DateType(), True),
    ("quantity", IntegerType(), True),
    ("gender", StringType(), True),
    ("age", StringType(), True),
    ("occupation", IntegerType(), True),
    ("city_category", StringType(), True),
    ("stay_in_current_city_years", IntegerType(), True),
    ("marital_status", BooleanType(), True),
    ("product_category", StringType(), True),
    ("price", PRICE, True),
    ("day", IntegerType(), True),
    ("month", IntegerType(), True),
    ("quarter", IntegerType(), True),
    ("year", IntegerType(), True),
    ("is_weekend", BooleanType(), True),
    ("supp_name", StringType(), True),
    ("store_name", StringType(), True),
)
