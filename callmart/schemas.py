"""Declared schemas of the source, mart and enrolment tables."""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()
_D = T.DoubleType()
_I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- IVR sources
IVR_CALLS = _struct(
    ("ivr_id", _L),
    ("phone_number", _S),
    ("ivr_result", _S),
    ("vdn_label", _S),
    ("start_date", _TS),
    ("end_date", _TS),
    ("total_duration", _D),
    ("customer_segment", _S),
    ("ivr_language", _S),
    ("steps_module", _L),
    ("module_aggregation", _S),
)

# "module_sequece" is the real (misspelt) column name of the module log.
IVR_MODULES = _struct(
    ("ivr_id", _L),
    ("module_sequece", _L),
    ("module_name", _S),
    ("module_duration", _L),
    ("module_result", _S),
)

IVR_STEPS = _struct(
    ("ivr_id", _L),
    ("module_sequece", _L),
    ("step_sequence", _L),
    ("step_name", _S),
    ("step_result", _S),
    ("step_description_error", _S),
    ("document_type", _S),
    ("document_identification", _S),
    ("customer_phone", _S),
    ("billing_account_id", _S),
)

# Which call records reached the warehouse when; a call's modules and steps come with it.
IVR_DELIVERIES = _struct(("ivr_id", _L), ("delivered_at", _TS))

IVR_SOURCES = {"ivr_calls": IVR_CALLS, "ivr_modules": IVR_MODULES, "ivr_steps": IVR_STEPS}

# Natural keys of the sources: rows equal on these columns are copies of one record.

# ---------------------------------------------------------------- IVR outputs
IVR_DETAIL = _struct(
    ("calls_ivr_id", _L),
    ("calls_phone_number", _S),
    ("calls_ivr_result", _S),
    ("calls_vdn_label", _S),
    ("calls_start_date", _TS),
    ("calls_start_date_id", _L),
    ("calls_end_date", _TS),
    ("calls_end_date_id", _L),
    ("calls_total_duration", _D),
    ("calls_customer_segment", _S),
    ("calls_ivr_language", _S),
    ("calls_steps_module", _L),
    ("calls_module_aggregation", _S),
    ("module_sequece", _L),
    ("module_name", _S),
    ("module_duration", _L),
    ("module_result", _S),
    ("step_sequence", _L),
    ("step_name", _S),
    ("step_result", _S),
    ("step_description_error", _S),
    ("document_type", _S),
    ("document_identification", _S),
    ("customer_phone", _S),
    ("billing_account_id", _S),
)

IVR_SUMMARY = _struct(
    ("ivr_id", _S),
    ("phone_number", _S),
    ("ivr_result", _S),
    ("vdn_aggregation", _S),
    ("start_date", _TS),
    ("end_date", _TS),
    ("total_duration", _L),
    ("customer_segment", _S),
    ("ivr_language", _S),
    ("steps_module", _L),
    ("module_aggregation", _S),
    ("document_type", _S),
    ("document_identification", _S),
    ("customer_phone", _S),
    ("billing_account_id", _S),
    ("masiva_lg", _L),
    ("info_by_phone_lg", _L),
    ("info_by_dni_lg", _L),
    ("repeated_phone_24H", _L),
    ("cause_recall_phone_24H", _L),
)

# ---------------------------------------------------------------- enrolment
ESTUDIANTES = _struct(
    ("id_estudiante", _L), ("nombres", _S), ("apellidos", _S), ("bootcamp_inscrito", _S),
    ("id_bootcamp", _L), ("pais", _S), ("email", _S), ("telefono", _S), ("direccion", _S),
    ("ciudad", _S), ("id_pago", _L), ("estado", _S),
)
# Change log of the students: each row as it was loaded, or the student deleted.
ESTUDIANTES_CAMBIOS = T.StructType([*_struct(("id_cambio", _L), ("cargado_en", _TS), ("borrado", T.BooleanType())).fields, *ESTUDIANTES.fields])
PROFESORES = _struct(
    ("id_profesor", _L), ("nombres", _S), ("apellidos", _S), ("pais", _S), ("cursos", _S),
    ("id_curso", _L), ("email", _S), ("telefono", _S), ("direccion", _S), ("ciudad", _S),
    ("id_pago", _L), ("estado", _S),
)
CURSOS = _struct(
    ("id_curso", _L), ("nombre", _S), ("duracion", _I), ("requiere_entrega", T.BooleanType()),
    ("numero_sesiones", _I), ("id_profesor", _L),
)
BOOTCAMPS = _struct(
    ("id_bootcamp", _L), ("nombre", _S), ("profesor", _S), ("id_profesor", _L), ("cursos", _S),
    ("id_curso", _L), ("id_estudiante", _L),
)
CERTIFICADOS = _struct(
    ("id_certificado", _L), ("nombre", _S), ("id_estudiante", _L), ("id_bootcamp", _L),
    ("fecha_emision", T.DateType()), ("estado", _S), ("codigo_validacion", _S),
)
EMPLEADOS = _struct(
    ("id_empleado", _L), ("nombres", _S), ("apellidos", _S), ("cargo", _S), ("email", _S),
    ("telefono", _S), ("direccion", _S), ("fecha_contrat", T.DateType()), ("salario_base", _D),
    ("estado", _S), ("profesion", _S), ("id_pago", _L),
)
# Raw export of payments: amount and date arrive as text and are conformed on load.
PAGOS_RAW = _struct(
    ("id_pago", _L), ("id_empleado", _L), ("id_estudiante", _L), ("monto", _S),
    ("fecha_pago", _S), ("tipo_pago", _S), ("metodo_pago", _S),
)

ENROLMENT_RAW = {
    "estudiantes": ESTUDIANTES,
    "pagos": PAGOS_RAW,
    "certificados": CERTIFICADOS,
    "profesores": PROFESORES,
    "cursos": CURSOS,
    "bootcamps": BOOTCAMPS,
    "empleados": EMPLEADOS,
}


# ---------------------------------------------------------------- enrolment constraints
# The declared constraints of the enrolment DDL, as plain data.  Primary keys are
# serial integers; VARCHAR limits are in characters; foreign keys name the parent
# table, matched on its primary key.
PRIMARY_KEYS = {
    "estudiantes": "id_estudiante",
    "profesores": "id_profesor",
    "cursos": "id_curso",
    "bootcamps": "id_bootcamp",
    "certificados": "id_certificado",
    "empleados": "id_empleado",
    "pagos": "id_pago",
}

NOT_NULL = {
    "estudiantes": ["nombres", "apellidos", "pais", "email"],
    "profesores": ["nombres", "apellidos", "pais", "email"],
    "cursos": ["nombre"],
    "bootcamps": ["nombre"],
    "certificados": ["nombre", "fecha_emision", "codigo_validacion"],
    "empleados": ["nombres", "apellidos", "cargo", "email", "fecha_contrat", "salario_base"],
    "pagos": ["fecha_pago", "tipo_pago", "metodo_pago"],
}

UNIQUE = {
    "estudiantes": ["email"],
    "profesores": ["email"],
    "empleados": ["email"],
    "certificados": ["codigo_validacion"],
}

VARCHAR_LIMITS = {
    "estudiantes": {
        "nombres": 100, "apellidos": 100, "bootcamp_inscrito": 100, "pais": 100, "email": 150,
        "telefono": 20, "direccion": 200, "ciudad": 100, "estado": 100,
    },
    "profesores": {
        "nombres": 100, "apellidos": 100, "pais": 100, "cursos": 100, "email": 150,
        "telefono": 20, "direccion": 200, "ciudad": 100, "estado": 100,
    },
    "cursos": {"nombre": 100},
    "bootcamps": {"nombre": 150, "profesor": 200, "cursos": 200},
    "certificados": {"nombre": 150, "estado": 100, "codigo_validacion": 50},
    "empleados": {
        "nombres": 100, "apellidos": 100, "cargo": 100, "email": 150, "telefono": 20,
        "direccion": 200, "estado": 100, "profesion": 100,
    },
    "pagos": {"tipo_pago": 150, "metodo_pago": 150},
}

FOREIGN_KEYS = [
    ("estudiantes", "id_bootcamp", "bootcamps"),
    ("certificados", "id_bootcamp", "bootcamps"),
    ("estudiantes", "id_pago", "pagos"),
    ("profesores", "id_pago", "pagos"),
    ("empleados", "id_pago", "pagos"),
    ("profesores", "id_curso", "cursos"),
    ("bootcamps", "id_curso", "cursos"),
    ("cursos", "id_profesor", "profesores"),
    ("bootcamps", "id_profesor", "profesores"),
    ("bootcamps", "id_estudiante", "estudiantes"),
    ("certificados", "id_estudiante", "estudiantes"),
    ("pagos", "id_estudiante", "estudiantes"),
    ("pagos", "id_empleado", "empleados"),
]

# CHECK rules: (table, column, SQL predicate that a non-NULL value must satisfy).
# pagos.monto is checked on its conformed numeric value.
CHECKS = [
    ("cursos", "duracion", "duracion > 0"),
    ("cursos", "numero_sesiones", "numero_sesiones >= 0"),
    ("pagos", "monto", "monto > 0"),
]

# Declared column types that the raw export carries as text.
TYPED_COLUMNS = {"pagos": {"monto": "decimal(10,2)", "fecha_pago": "date"}}

# Column defaults applied when a load omits the column.
DEFAULTS = {"cursos": {"requiere_entrega": False}}
