"""Hand-made IVR rows with known answers (made up for the tests)."""

import datetime as dt

from callmart.schemas import IVR_CALLS, IVR_MODULES, IVR_STEPS


def _ts(s):
    if s is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in s else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(s, fmt).replace(tzinfo=dt.timezone.utc)


CALLS = [
    # ivr_id, phone, vdn_label, start, end, duration
    (1, "P1", "ATC_GENERAL", "2024-01-01 10:00:00", "2024-01-01 10:01:00", 60.4),
    (2, "P1", "TECH_FIBRA", "2024-01-02 10:00:00", "2024-01-02 10:00:03", 2.5),
    (3, "P1", "ABSORPTION", "2024-01-03 10:00:00.000001", "2024-01-03 10:00:04", 3.5),
    (4, "P2", "ABSORPTION_2", "2024-01-31 23:59:30", "2024-02-01 00:00:30", 60.0),
    (5, "P2", "atc_general", "2024-01-31 23:59:30", None, None),
    (6, None, None, "2024-01-05 08:00:00", "2024-01-05 08:00:01", 1.0),
    (7, None, "VENTAS", "2024-01-05 09:00:00", "2024-01-05 09:00:01", 1.0),
    (8, "P1", "TECH", None, None, 0.0),
]

MODULES = [
    (1, 1, "WELCOME"), (1, 2, "AVERIA_MASIVA"), (2, 1, "IDENTIFICACION"), (3, 1, None),
    (4, 1, "WELCOME"), (99, 1, "AVERIA_MASIVA"),
]

STEPS = [
    # ivr_id, module_sequece, step_sequence, name, result, doc type, doc id, phone, billing
    (1, 1, 1, "CUSTOMERINFOBYPHONE.TX", "OK", "UNKNOWN", "UNKNOWN", "T100", "B1"),
    (1, 1, 2, "CUSTOMERINFOBYDNI.TX", "NOK", "DNI", "UNKNOWN", "UNKNOWN", "DESCONOCIDO"),
    (2, 1, 1, "CUSTOMERINFOBYDNI.TX", "OK", "NIE", "X9", "DESCONOCIDO", "B3"),
    (2, 1, 2, "MENU", "OK", "DNI", "Z1", None, "B2"),
    (2, 1, 3, "CUSTOMERINFOBYPHONE.TX", "NOK", "CIF", None, "UNKNOWN", "UNKNOWN"),
    (4, 1, 1, "MENU", None, "DESCONOCIDO", "A7", "", "unknown"),
    (1, 9, 1, "CUSTOMERINFOBYDNI.TX", "OK", "DNI", "A0", "T000", "B0"),
]

# ivr_id: vdn, duration, doc type, doc id, phone, billing, masiva, by_phone, by_dni, back, forward
SUMMARY = {
    "1": ("FRONT", 60, None, None, "T100", "B1", 1, 1, 0, 0, 1),
    "2": ("TECH", 3, "DNI", "Z1", None, "B2", 0, 0, 1, 1, 0),
    "3": ("ABSORPTION", 4, None, None, None, None, 0, 0, 0, 0, 0),
    "4": ("RESTO", 60, None, None, "", "unknown", 0, 0, 0, 1, 1),
    "5": ("RESTO", None, None, None, None, None, None, 0, 0, 1, 1),
    "6": ("RESTO", 1, None, None, None, None, None, 0, 0, 0, 0),
    "7": ("RESTO", 1, None, None, None, None, None, 0, 0, 0, 0),
    "8": ("TECH", 0, None, None, None, None, None, 0, 0, 0, 0),
}


def frames(spark, repeat=False):
    calls = [(i, p, "OK", v, _ts(s), _ts(e), d, "SEG", "ES", 1, "M") for i, p, v, s, e, d in CALLS]
    modules = [(i, q, n, 10, "OK") for i, q, n in MODULES]
    steps = [(i, q, s, n, r, "ERR", dt_, di, ph, b) for i, q, s, n, r, dt_, di, ph, b in STEPS]
    if repeat:
        calls, modules, steps = calls + calls[:3], modules + modules[:2], steps + steps[:4]
    return (spark.createDataFrame(calls, IVR_CALLS), spark.createDataFrame(modules, IVR_MODULES),
            spark.createDataFrame(steps, IVR_STEPS))
