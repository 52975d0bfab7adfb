"""The bucketed neighbour window against brute-force definitions."""

import datetime as dt
import random

import pytest

from callmart.operators.neighbours import chains, previous_in_sequence, recall_flags
from callmart.schemas import IVR_CALLS

H = 24 * 3600 * 10**6
EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _random_calls(seed, n=600):
    rnd = random.Random(seed)
    phones = ["A", "B", "C", "UNKNOWN", None, "A "]
    rows = []
    for i in range(n):
        kind = rnd.random()
        if kind < 0.15 and rows:  # tie with an earlier call
            t = rows[rnd.randrange(len(rows))][1]
        elif kind < 0.3 and rows:  # exactly 24 h (or 24 h + 1 us) after an earlier call
            base = rows[rnd.randrange(len(rows))][1]
            t = None if base is None else base + H + rnd.choice([0, 1, -1])
        elif kind < 0.35:
            t = None
        else:
            t = rnd.randrange(0, 20 * H)
        rows.append((i * 7 + 3, t, rnd.choice(phones)))
    return rows


def _df(spark, rows):
    data = [(i, p, None, None, None if t is None else EPOCH + dt.timedelta(microseconds=t), None, None,
             None, None, None, None) for i, t, p in rows]
    return spark.createDataFrame(data, IVR_CALLS)


def _brute(rows):
    out = {}
    for i, t, p in rows:
        back = fwd = 0
        if t is not None and p is not None:
            for j, u, q in rows:
                if j != i and q == p and u is not None:
                    back |= t - H <= u <= t
                    fwd |= t <= u <= t + H
        out[i] = (int(back), int(fwd))
    return out


@pytest.mark.parametrize("seed,bucket", [(1, 3600 * 10**6), (2, 60 * 10**6), (3, H), (4, 7 * H)])
def test_recall_flags_match_brute_force(spark, seed, bucket):
    rows = _random_calls(seed)
    got = {r[0]: (r[1], r[2]) for r in recall_flags(_df(spark, rows), bucket_micros=bucket).collect()}
    assert got == _brute(rows)


def test_as_written_flags_equal_the_forward_flag(spark):
    rows = _random_calls(5)
    exp = _brute(rows)
    got = recall_flags(_df(spark, rows), recall="as_written").collect()
    assert {r[0]: (r[1], r[2]) for r in got} == {k: (v[1], v[1]) for k, v in exp.items()}


def test_ignored_phones_get_zero(spark):
    rows = _random_calls(6)
    got = recall_flags(_df(spark, rows), ignore_phones=("UNKNOWN",)).collect()
    phone = {i: p for i, _, p in rows}
    assert all((r[1], r[2]) == (0, 0) for r in got if phone[r[0]] == "UNKNOWN")


def _ordered(rows):
    by = {}
    for i, t, p in rows:
        if t is not None and p is not None:
            by.setdefault(p, []).append((t, i))
    return {p: sorted(v) for p, v in by.items()}


def test_previous_call_and_gap(spark):
    rows = _random_calls(7)
    exp = {}
    for p, seq in _ordered(rows).items():
        for k, (t, i) in enumerate(seq):
            exp[i] = (p, None, None) if k == 0 else (p, seq[k - 1][1], (t - seq[k - 1][0]) / 1e6)
    got = {r[0]: (r[1], r[2], r[3]) for r in previous_in_sequence(_df(spark, rows)).collect()}
    assert got == exp


@pytest.mark.parametrize("bucket", [3600 * 10**6, H])
def test_chains(spark, bucket):
    rows = _random_calls(8, n=400)
    exp = set()
    for p, seq in _ordered(rows).items():
        start = 0
        for k in range(1, len(seq) + 1):
            if k == len(seq) or seq[k][0] - seq[k - 1][0] > H:
                exp.add((p, seq[start][1], k - start))
                start = k
    got = {(r["phone_number"], r["first_ivr_id"], r["calls"])
           for r in chains(_df(spark, rows), bucket_micros=bucket).collect()}
    assert got == exp
