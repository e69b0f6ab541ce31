"""Schemas and column groups for shipment lines and the input feeds."""

from collections.abc import Mapping

AMOUNT_TYPE = "decimal(18,4)"
RATIO_TYPE = "decimal(18,2)"

# The columns of a shipment line in export order, with the types they have after cleaning.
LINE_TYPES = {
    "id": "bigint",
    "project_code": "string",
    "pq_number": "string",
    "po_so_number": "string",
    "asn_dn_number": "string",
    "country": "string",
    "managed_by": "string",
    "fulfill_via": "string",
    "vendor_inco_term": "string",
    "shipment_mode": "string",
    "pq_first_sent_to_client_date": "date",
    "po_sent_to_vendor_date": "date",
    "scheduled_delivery_date": "date",
    "delivered_to_client_date": "date",
    "delivery_recorded_date": "date",
    "product_group": "string",
    "sub_classification": "string",
    "vendor": "string",
    "item_description": "string",
    "molecule_test_type": "string",
    "brand": "string",
    "dosage": "string",
    "dosage_form": "string",
    "unit_of_measure_per_pack": "int",
    "line_item_quantity": AMOUNT_TYPE,
    "line_item_value": AMOUNT_TYPE,
    "pack_price": AMOUNT_TYPE,
    "unit_price": AMOUNT_TYPE,
    "manufacturing_site": "string",
    "first_line_designation": "string",
    "weight_kilograms": AMOUNT_TYPE,
    "freight_cost_usd": AMOUNT_TYPE,
    "line_item_insurance_usd": AMOUNT_TYPE,
}

DERIVED_COLUMNS = (
    "planned_lead_time_days",
    "actual_lead_time_days",
    "is_on_time",
    "freight_pct_of_value",
    "freight_cost_per_kg",
)

LINE_COLUMNS = tuple(LINE_TYPES)
FACT_COLUMNS = LINE_COLUMNS + DERIVED_COLUMNS
TEXT_COLUMNS = tuple(name for name, dtype in LINE_TYPES.items() if dtype == "string")
DATE_COLUMNS = tuple(name for name, dtype in LINE_TYPES.items() if dtype == "date")
NUMERIC_COLUMNS = tuple(
    name for name, dtype in LINE_TYPES.items() if dtype in ("int", AMOUNT_TYPE)
)

# Raw rows that match on these columns are duplicates of the same shipment line.
DUPLICATE_KEY = (
    "project_code",
    "pq_number",
    "po_so_number",
    "item_description",
    "line_item_value",
)

# A shipping lane is identified by destination country, shipment mode and vendor.
LANE_COLUMNS = ("country", "shipment_mode", "vendor")

# The columns that reports group by.
DIMENSIONS = (*LANE_COLUMNS, "product_group")


def _to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


TYPED_SCHEMA = _to_ddl(LINE_TYPES)

# Load every column except the id as a string so that malformed values cannot fail the load.
RAW_SCHEMA = _to_ddl(dict.fromkeys(LINE_COLUMNS, "string") | {"id": "bigint"})

INPUT_SCHEMAS = {
    "csv_records": "record_id bigint, file_name string, record_no int, record_text string",
    "raw_shipments": RAW_SCHEMA,
    "shipment_facts": TYPED_SCHEMA,
    "shipment_revisions": (
        f"revision_id bigint, exported_at timestamp, received_at timestamp, {RAW_SCHEMA}"
    ),
    "delivery_records": (
        "delivery_id bigint, id bigint, delivered_to_client_date date, "
        "recorded_at timestamp, received_at timestamp"
    ),
    "assistant_log": "query_id bigint, asked_at timestamp, question string, sql_text string",
}
