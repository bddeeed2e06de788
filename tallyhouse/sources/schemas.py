"""Schema definitions for the input and warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)


def schema_of(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from the given fields, followed by nullable columns given as ``name=type``."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Raise ValueError if any are missing."""
    available = {name.lower() for name in df.columns}
    missing = [name for name in schema.names if name.lower() not in available]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select([col(f.name).cast(f.dataType).alias(f.name) for f in schema])


@dataclass(frozen=True)
class Layout:
    """The record layout of an extract: key columns followed by value columns."""

    key: StructType
    value: StructType

    @property
    def schema(self) -> StructType:
        """The full schema, with key columns first."""
        return schema_of(*self.key, *self.value)


CUSTOMER = schema_of(
    customer_id=BIGINT,
    customer_name=TEXT,
    email_id=TEXT,
    country_code=TEXT,
    customer_status=TEXT,
    created_ts=TIMESTAMP,
    updated_ts=TIMESTAMP,
)

ORDER = schema_of(
    order_id=BIGINT,
    customer_id=BIGINT,
    order_date=DATE,
    order_status=TEXT,
    channel=TEXT,
    created_ts=TIMESTAMP,
    updated_ts=TIMESTAMP,
)

ORDER_ITEM = schema_of(
    order_id=BIGINT,
    item_id=BIGINT,
    product_code=TEXT,
    quantity=BIGINT,
    unit_price=PRICE,
    amount=AMOUNT,
    updated_ts=TIMESTAMP,
)

PAYMENT = schema_of(
    payment_id=BIGINT,
    order_id=BIGINT,
    payment_mode=TEXT,
    payment_status=TEXT,
    payment_amount=AMOUNT,
    payment_ts=TIMESTAMP,
    updated_ts=TIMESTAMP,
)

FACT = schema_of(
    order_id=BIGINT,
    customer_id=BIGINT,
    customer_name=TEXT,
    country_code=TEXT,
    order_date=DATE,
    order_created_ts=TIMESTAMP,
    payment_ts=TIMESTAMP,
    pay_latency_minutes=BIGINT,
    processing_days=BIGINT,
    product_code=TEXT,
    quantity=BIGINT,
    unit_price=PRICE,
    line_item_amount=AMOUNT,
    tax_amount=AMOUNT,
    gross_amount=DecimalType(14, 2),
    order_status=TEXT,
    channel=TEXT,
    payment_mode=TEXT,
    payment_status=TEXT,
    order_value_segment=TEXT,
    revenue_impact_status=TEXT,
    fct_order_sk=TEXT,
)

FACT_LAYOUT = Layout(
    key=schema_of(FACT["order_id"], FACT["product_code"]),
    value=schema_of(
        *(f for f in FACT if f.name not in ("order_id", "product_code", "fct_order_sk"))
    ),
)

SALES = schema_of(
    order_id=BIGINT,
    customer_id=BIGINT,
    customer_name=TEXT,
    country_code=TEXT,
    total_qty=BIGINT,
    total_amount=DecimalType(22, 2),
    payment_status=TEXT,
)

AUDIT_HEADER = schema_of(
    dq_header_sk=BIGINT,
    target_table_nm=TEXT,
    dq_type_dc=TEXT,
    controlm_o_dt=DATE,
    status_cd=TEXT,
    failed_cnt=BIGINT,
    total_cnt=BIGINT,
    etl_nr=BIGINT,
    etl_recorded_gmts=TIMESTAMP,
    source_table_nm=TEXT,
)

AUDIT_DETAIL = schema_of(
    dq_detail_sk=BIGINT,
    dq_header_sk=BIGINT,
    controlm_o_dt=DATE,
    record_id=TEXT,
    etl_nr=BIGINT,
    etl_recorded_gmts=TIMESTAMP,
    src_failed_value_txt=TEXT,
    src_failed_cde_txt=TEXT,
    key_cde_txt=TEXT,
    tgt_failed_value_txt=TEXT,
    tgt_failed_cde_txt=TEXT,
)

EXTRACT_LINE = schema_of(line_id=BIGINT, record_txt=TEXT)
