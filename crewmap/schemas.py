"""Explicit schemas for the input tables. Input schemas are never inferred."""

DRIVERS_SCHEMA = """
    driver_id BIGINT, external_id STRING, name STRING, email STRING, phone_number STRING,
    job_position STRING, base_location STRING, company STRING, is_montor INT, prevent_update INT,
    date_of_birth DATE, access_group_name STRING, access_group_short STRING, courses STRING,
    created_at TIMESTAMP, updated_at TIMESTAMP
"""

VEHICLES_SCHEMA = """
    vehicle_id BIGINT, asset_id STRING, driver_id BIGINT, serial_no STRING, status STRING,
    license_plate STRING, make STRING, model STRING, vin STRING, color STRING, unit_type STRING,
    latitude DOUBLE, longitude DOUBLE, speed DOUBLE, direction DOUBLE, accuracy DOUBLE,
    is_moving INT, signal_source STRING, odometer DOUBLE, fuel_type STRING,
    fuel_consumption DOUBLE, notes STRING, location_timestamp TIMESTAMP, last_updated TIMESTAMP
"""

SCHEDULES_SCHEMA = """
    external_id STRING, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, is_deleted INT,
    vakt_location STRING
"""

TELEMATICS_REPORTS_SCHEMA = """
    seq BIGINT, polled_at TIMESTAMP, asset_id STRING, vin STRING, color STRING, fuel_type STRING,
    fuel_consumption DOUBLE, license_plate STRUCT<number STRING>,
    manufacturer STRUCT<name STRING>, model STRUCT<name STRING>,
    unit STRUCT<serial_number STRING, type STRING>, odometer STRUCT<value DOUBLE>,
    location STRUCT<
        latitude DOUBLE, longitude DOUBLE, course DOUBLE, accuracy DOUBLE, in_movement BOOLEAN,
        timestamp STRING, signal_source STRING>,
    driver STRUCT<external_id STRING, name STRING, email STRING, phone_number STRING>
"""

PAYLOADS_SCHEMA = "payload_id BIGINT, polled_at TIMESTAMP, body STRING"

# A map service request or response, keyed by call ID. A null attempt means the first attempt.
SEND_ATTEMPTS_SCHEMA = f"{PAYLOADS_SCHEMA}, attempt INT"

RESPONSES_SCHEMA = "file_id BIGINT, received_at TIMESTAMP, content BINARY"

ROSTER_FILES_SCHEMA = RESPONSES_SCHEMA

EMPLOYEE_FIELDS = """
    employee_id STRING, employee_number STRING, email STRING, mobile_phone STRING,
    birth_date STRING, title STRING, department_name STRING, company_name STRING,
    hired_company_name STRING
"""

EMPLOYEES_SCHEMA = f"seq BIGINT, {EMPLOYEE_FIELDS}"

CARD_LIST_TYPE = (
    "ARRAY<STRUCT<area_of_validity STRING, approvals ARRAY<STRUCT<short_name STRING>>>>"
)

SAFETY_CARDS_SCHEMA = f"employee_id STRING, cards {CARD_LIST_TYPE}"

COURSE_COMPLETIONS_SCHEMA = "course_id STRING, employee_id STRING"

FEATURE_ATTRIBUTES = {
    "id": "BIGINT",
    "name": "STRING",
    "access_group": "STRING",
    "phone": "STRING",
    "direction": "DOUBLE",
    "last_updated": "BIGINT",
    "asset_id": "STRING",
    "external_id": "STRING",
    "is_active": "INT",
    "has_shift": "INT",
    "vakt_location": "STRING",
    "visible": "INT",
    "email": "STRING",
    "job_position": "STRING",
    "is_montor": "INT",
    "courses": "STRING",
    "base_location": "STRING",
    "color": "STRING",
    "make": "STRING",
    "model": "STRING",
    "license_plate": "STRING",
    "is_safety_leader": "INT",
    "can_work_alone": "INT",
    "is_learner": "INT",
    "company": "STRING",
}

ATTRIBUTE_FIELDS = ", ".join(
    f"{name} {data_type}" for name, data_type in FEATURE_ATTRIBUTES.items()
)

GEOMETRY_TYPE = "STRUCT<x DOUBLE, y DOUBLE, spatial_reference STRUCT<wkid INT>>"

LAYER_FEATURES_SCHEMA = (
    f"object_id BIGINT, attributes STRUCT<{ATTRIBUTE_FIELDS}>, geometry {GEOMETRY_TYPE}"
)

EDIT_RESULTS_SCHEMA = """
    call_id BIGINT, object_id BIGINT, sent_at TIMESTAMP, success BOOLEAN,
    error STRUCT<code INT, description STRING, details ARRAY<STRING>>
"""

TABLE_SCHEMAS = {
    "drivers": DRIVERS_SCHEMA,
    "vehicles": VEHICLES_SCHEMA,
    "schedules": SCHEDULES_SCHEMA,
    "telematics_reports": TELEMATICS_REPORTS_SCHEMA,
    "contractor_payloads": PAYLOADS_SCHEMA,
    "availability_payloads": PAYLOADS_SCHEMA,
    "roster_files": ROSTER_FILES_SCHEMA,
    "employees": EMPLOYEES_SCHEMA,
    "safety_cards": SAFETY_CARDS_SCHEMA,
    "course_completions": COURSE_COMPLETIONS_SCHEMA,
    "layer_features": LAYER_FEATURES_SCHEMA,
    "edit_results": EDIT_RESULTS_SCHEMA,
}
