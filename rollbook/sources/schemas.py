"""Declared schemas and keys of the warehouse tables.

Ids, flags, dates and times are all strings, used exactly as stored. Keys are not enforced.
"""

from __future__ import annotations

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

STUDENTS = "dw_student"
ENROLMENTS = "dw_regist"
REFUNDS = "dw_stu_ret_info"
CLASSES = "dw_class"
LESSONS = "dw_curriculum"
TEACHERS = "dw_teacher"
TUTORS = "dw_tutor"
CONTACTS = "dw_student_contact"

# Ids are scoped to a branch, so every key includes ``city_id``. It comes last because Spark sorts
# fastest when the leading column has high cardinality.
STUDENT_KEY = ("stu_id", "city_id")
CLASS_KEY = ("cla_id", "city_id")
STAFF_KEY = ("tea_id", "city_id")
SEAT_KEY = ("stu_id", "cla_id", "city_id")

# The column that, together with ``city_id``, is expected to uniquely identify a row.
ID_COLUMNS = {
    STUDENTS: "stu_id",
    CLASSES: "cla_id",
    LESSONS: "cuc_id",
    TEACHERS: "tea_id",
    TUTORS: "tutor_id",
}

# String columns that a warehouse may store as native dates or timestamps instead.
NATIVE_TYPES = {
    **dict.fromkeys(("cla_s_date", "cuc_date"), ("date",)),
    **dict.fromkeys(
        ("create_time", "reg_time", "refund_time"), ("timestamp", "timestamp_ntz")
    ),
}

_NUMBER_TYPES = {
    **dict.fromkeys(
        ("reg_cuc_cnt", "ret_cuc_cnt", "total_cuc_cnt", "cuc_no"), IntegerType()
    ),
    **dict.fromkeys(("contact_id", "phone_hash"), LongType()),
}


def _build_schema(columns: str) -> StructType:
    names = columns.split()
    return StructType(
        [StructField(name, _NUMBER_TYPES.get(name, StringType())) for name in names]
    )


# Source tables for the reports.
SCHEMAS = {
    STUDENTS: _build_schema(
        "city_id city_name stu_id stu_real_name create_time is_del"
    ),
    ENROLMENTS: _build_schema(
        "city_id city_name stu_id cur_cla_id pay_flag reg_time reg_cuc_cnt"
    ),
    REFUNDS: _build_schema(
        "city_id city_name stu_id rc_cla_id ret_cla_type refund_time reg_cuc_cnt ret_cuc_cnt"
    ),
    CLASSES: _build_schema(
        "city_id cla_id class_type term_id total_cuc_cnt cla_s_date tea_id tutor_id venue_id "
        "venue_name subj_id subj_name lvl_id lvl_name is_del is_lvl_can is_cla_clo"
    ),
    LESSONS: _build_schema("city_id cla_id cuc_id cuc_no cuc_date cuc_s_time tea_id"),
    TEACHERS: _build_schema(
        "city_id city_name tea_id tea_name tea_real_name emp_no create_time tea_state"
    ),
    TUTORS: _build_schema(
        "city_id city_name tutor_id tutor_real_name emp_no create_time is_freeze"
    ),
}
ALL_SCHEMAS = {
    **SCHEMAS,
    CONTACTS: _build_schema(
        "city_id contact_id stu_id birth_date guardian_name phone_hash"
    ),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaError` if a declared column of ``table`` is missing or mistyped.

    Extra columns and column order are ignored.
    """
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in ALL_SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{table}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
