"""Declared schemas and value vocabularies of the visit star.

Every table is read with a declared schema, so a file that drifts from the
model fails at read time instead of producing silently different columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


VISITS_SCHEMA = _schema(
    ("visit_id", LongType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("region", StringType()),
    ("province", StringType()),
    ("district", StringType()),
    ("sex", StringType()),
    ("age_group", StringType()),
    ("visit_count", IntegerType()),
    ("plan_id", LongType()),
    ("facility_id", LongType()),
    ("service_id", LongType()),
    ("created_at", TimestampType()),
)

FACILITIES_SCHEMA = _schema(
    ("facility_id", LongType()),
    ("facility_code", StringType()),
    ("facility_name", StringType()),
    ("facility_level", StringType()),
    ("facility_region", StringType()),
    ("facility_province", StringType()),
    ("facility_district", StringType()),
    ("created_at", TimestampType()),
)

SERVICES_SCHEMA = _schema(
    ("service_id", LongType()),
    ("service_name", StringType()),
    ("service_category", StringType()),
    ("created_at", TimestampType()),
)

PLANS_SCHEMA = _schema(
    ("plan_id", LongType()),
    ("plan_name", StringType()),
    ("plan_description", StringType()),
    ("created_at", TimestampType()),
)

SCENARIOS_SCHEMA = _schema(
    ("scenario_id", LongType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("region", StringType()),
    ("age_group", StringType()),
    ("sex", StringType()),
    ("facility_level", StringType()),
    ("service_category", StringType()),
    ("plan_name", StringType()),
    ("lag_1", DoubleType()),
    ("rolling_mean_3", DoubleType()),
    ("rolling_mean_6", DoubleType()),
)

# The raw extract holds text only: numbers are parsed after the read, so a
# malformed cell rejects one line instead of aborting the whole load.
EXTRACT_TEXT_COLUMNS = (
    "year",
    "month",
    "region",
    "province",
    "district",
    "facility_code",
    "facility_name",
    "facility_level",
    "plan_name",
    "service_name",
    "sex",
    "age_group",
    "visit_count",
)

EXTRACT_SCHEMA = StructType(
    [StructField("line_no", LongType(), True), StructField("source_file", StringType(), True)]
    + [StructField(name, StringType(), True) for name in EXTRACT_TEXT_COLUMNS]
)

# CSV files as sent, with their whole text.
RAW_FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType(), True),
        StructField("file_name", StringType(), True),
        StructField("content", StringType(), True),
    ]
)

# Updates of visits name the visit and any of its data columns.
VISIT_UPDATES_SCHEMA = StructType(
    [StructField("update_id", LongType(), True)]
    + [StructField(f.name, f.dataType, True) for f in VISITS_SCHEMA.fields if f.name != "created_at"]
)

# An update of the dimensions may name a facility, a service and a plan.
MASTER_UPDATES_SCHEMA = StructType(
    [StructField("update_id", LongType(), True)]
    + [
        StructField(f.name, f.dataType, True)
        for schema in (FACILITIES_SCHEMA, SERVICES_SCHEMA, PLANS_SCHEMA)
        for f in schema.fields
        if f.name != "created_at"
    ]
)

TABLE_SCHEMAS = {
    "visits": VISITS_SCHEMA,
    "facilities": FACILITIES_SCHEMA,
    "services": SERVICES_SCHEMA,
    "plans": PLANS_SCHEMA,
    "scenarios": SCENARIOS_SCHEMA,
    "visit_extract": EXTRACT_SCHEMA,
    "raw_files": RAW_FILES_SCHEMA,
    "visit_updates": VISIT_UPDATES_SCHEMA,
    "master_updates": MASTER_UPDATES_SCHEMA,
}

VISIT_COLUMNS = [f.name for f in VISITS_SCHEMA.fields]

# Columns that carry the data of a visit row; the id and load time do not.
VISIT_DATA_COLUMNS = [c for c in VISIT_COLUMNS if c not in ("visit_id", "created_at")]

# Seed rows of the plan dimension: id, name and description of the five plans.
SEED_PLANS = (
    (1, "SEGURO GRATUITO", "Cobertura subsidiada para personas sin otro seguro"),
    (2, "SEGURO PARA TODOS", "Cobertura universal con prestaciones basicas"),
    (3, "SEGURO MICROEMPRESA", "Cobertura contributiva para trabajadores de pequenas empresas"),
    (4, "SEGURO INDEPENDIENTE", "Cobertura contributiva para trabajadores por cuenta propia"),
    (5, "SEGURO EMPRENDEDOR", None),
)
PLAN_NAMES = tuple(name for _, name, _ in SEED_PLANS)

# Seed rows of the service dimension: the ten base services and their categories.
SEED_SERVICES = (
    (1, "MEDICINA GENERAL", "CONSULTA_EXTERNA"),
    (2, "PEDIATRIA", "CONSULTA_EXTERNA"),
    (3, "GINECOLOGIA", "CONSULTA_EXTERNA"),
    (4, "OBSTETRICIA", "CONSULTA_EXTERNA"),
    (5, "EMERGENCIA", "EMERGENCIA"),
    (6, "HOSPITALIZACION", "HOSPITALIZACION"),
    (7, "CIRUGIA", "CIRUGIA"),
    (8, "LABORATORIO", "APOYO_DIAGNOSTICO"),
    (9, "RADIOLOGIA", "APOYO_DIAGNOSTICO"),
    (10, "FARMACIA", "APOYO_CLINICO"),
)

# Category given to a service first seen in an extract.
NEW_SERVICE_CATEGORY = "OTRO"

# Text stored for a required field that the extract left empty.
UNSPECIFIED = "NO_ESPECIFICADO"

SEXES = ("MASCULINO", "FEMENINO")
AGE_GROUPS = ("00-04", "05-11", "12-17", "18-29", "30-59", "60+")
FACILITY_LEVELS = ("I", "II", "III")

# Column widths of the stored star.
GEO_WIDTH = 100
SEX_WIDTH = 20
AGE_WIDTH = 20
FACILITY_CODE_WIDTH = 50
FACILITY_NAME_WIDTH = 200
FACILITY_LEVEL_WIDTH = 10
SERVICE_NAME_WIDTH = 200
SERVICE_CATEGORY_WIDTH = 100
PLAN_NAME_WIDTH = 100
PLAN_DESCRIPTION_WIDTH = 500

# Valid periods: stored facts and what-if scenarios.
FACT_YEARS = (2020, 2025)
SCENARIO_YEARS = (2020, 2030)

# Reject reasons of the load, in the order they are tested.
REJECT_REASONS = ("plan_invalido", "ipress_invalido", "servicio_invalido", "otros_errores")

# The demand series of the models and the order of rows within one series.
SERIES_KEY = ("region", "sex", "age_group", "service_category", "plan_name")

MODEL_TYPES = ("linear", "random_forest", "gradient_boosting", "poisson")

