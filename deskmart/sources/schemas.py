"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns of the ticket export, in source order.
TICKET_COLUMNS = (
    "inc_business_service",
    "inc_category",
    "inc_number",
    "inc_priority",
    "inc_sla_due",
    "inc_sys_created_on",
    "inc_resolved_at",
    "inc_assigned_to",
    "inc_state",
    "inc_cmdb_ci",
    "inc_caller_id",
    "inc_short_description",
    "inc_assignment_group",
    "inc_close_code",
    "inc_close_notes",
)
TIME_COLUMNS = ("inc_sys_created_on", "inc_resolved_at")
FREE_TEXT_COLUMNS = ("inc_short_description", "inc_close_notes")


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_TEXT = StringType()
_CELL_TYPES = dict.fromkeys(TICKET_COLUMNS, _TEXT)
_TICKET_TYPES = _CELL_TYPES | dict.fromkeys(TIME_COLUMNS, TimestampNTZType())

TICKET_CELLS_SCHEMA = _schema(**_CELL_TYPES)
RAW_TABLE_SCHEMA = _schema(**_TICKET_TYPES, resolution_time_hours=DoubleType())

INPUT_SCHEMAS = {
    "raw_tickets": _schema(**_TICKET_TYPES),
    "ticket_changes": _schema(
        change_id=LongType(),
        extract_date=DateType(),
        updated_at=TimestampNTZType(),
        is_deleted=BooleanType(),
        **_TICKET_TYPES,
    ),
    "sheet_rows": _schema(
        row_id=LongType(), workbook=_TEXT, sheet_name=_TEXT, **_CELL_TYPES
    ),
    "csv_records": _schema(record_id=LongType(), file_name=_TEXT, record_text=_TEXT),
    "sla_policies": _schema(
        policy_name=_TEXT, inc_priority=_TEXT, target_hours=IntegerType()
    ),
    "dashboard_views": _schema(
        view_id=LongType(),
        start_date=DateType(),
        end_date=DateType(),
        priority_levels=ArrayType(_TEXT),
        categories=ArrayType(_TEXT),
    ),
    "column_rules": _schema(
        rule_id=LongType(),
        column_name=_TEXT,
        test_name=_TEXT,
        accepted=ArrayType(_TEXT),
    ),
}
