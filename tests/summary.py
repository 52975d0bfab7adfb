"""The per-call summary worked out call by call in plain Python, to hold the job against."""

import bisect
import datetime as dt
import math
from collections import defaultdict

import pyarrow.parquet as pq

DAY = dt.timedelta(days=1)


def known(value):
    return value is not None and value not in ("UNKNOWN", "DESCONOCIDO")


def route(label):
    label = label or ""
    return "FRONT" if label.startswith("ATC") else "TECH" if label.startswith("TECH") else \
        "ABSORPTION" if label == "ABSORPTION" else "RESTO"


def rounded(x):
    return None if x is None or not math.isfinite(x) else int(math.copysign(math.floor(abs(x) + 0.5), x))


def summary_rows(df):
    plain = lambda v: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v
    rows = [tuple(plain(v) for v in r.values()) for r in df.toArrow().to_pylist()]
    assert len(rows) == len(set(rows))
    return set(rows)
