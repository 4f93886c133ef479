"""The raw input tables and their declared schemas.

Inputs arrive as one Parquet file per table in a data folder. The declared schemas below are
the contract for the raw layer: ``load_raw_sources`` reads with them, and streaming readers,
which cannot infer a schema, use them as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared column names and types of the raw rental sources.
HOSTS_SCHEMA = (
    "id bigint, name string, is_superhost string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz"
)
LISTINGS_SCHEMA = (
    "id bigint, listing_url string, name string, room_type string, minimum_nights int, "
    "host_id bigint, price string, created_at timestamp_ntz, updated_at timestamp_ntz"
)
REVIEWS_SCHEMA = (
    "listing_id bigint, date date, reviewer_name string, comments string, sentiment string, "
    "loaded_at timestamp_ntz"
)
FULL_MOON_SCHEMA = "full_moon_date date"

# Declared nested schema of the point-of-sale invoice records.
INVOICE_SCHEMA = (
    "InvoiceNumber string, CreatedTime bigint, StoreID string, PosID string, CashierID string, "
    "CustomerType string, CustomerCardNo string, TotalAmount double, NumberOfItems bigint, "
    "PaymentMethod string, TaxableAmount double, CGST double, SGST double, CESS double, "
    "DeliveryType string, "
    "DeliveryAddress struct<AddressLine: string, City: string, ContactNumber: string, "
    "PinCode: string, State: string>, "
    "InvoiceLineItems array<struct<ItemCode: string, ItemDescription: string, "
    "ItemPrice: double, ItemQty: bigint, TotalValue: double>>"
)

TAXI_SCHEMA = (
    "vendor_id string, vendor_name string, pickup_at timestamp_ntz, dropoff_at timestamp_ntz, "
    "passenger_count int, trip_distance double, Payment_Type string, Fare_Amt double, "
    "surcharge double, Tip_Amt double, Total_Amt double"
)

RAW_SCHEMAS = {
    "hosts": HOSTS_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "full_moon_dates": FULL_MOON_SCHEMA,
    "invoices": INVOICE_SCHEMA,
    "taxi_trips": TAXI_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder, as stored."""
    return spark.read.parquet(table_path(data_dir, name))


class SourceSchemaError(ValueError):
    """Raised when a source file's columns do not fit the declared schema."""


def read_declared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table read with its declared schema.

    The file's own schema (from its footers) is compared first: a declared column that is
    missing or stored with another type fails the load instead of turning into NULLs, and so does
    a stored column that is not declared instead of being left out.
    """
    path = table_path(data_dir, name)
    declared = StructType.fromDDL(RAW_SCHEMAS[name])
    stored = {f.name.lower(): f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = [
        f"{f.name}: declared {f.dataType.simpleString()}, stored "
        f"{stored[f.name.lower()].simpleString() if f.name.lower() in stored else 'nothing'}"
        for f in declared.fields
        if stored.get(f.name.lower()) != f.dataType
    ]
    names = {f.name.lower() for f in declared.fields}
    problems += [f"{name}: not declared" for name in stored if name not in names]
    if problems:
        raise SourceSchemaError(f"{path} does not fit its declared schema: {problems}")
    return spark.read.schema(declared).parquet(path)
