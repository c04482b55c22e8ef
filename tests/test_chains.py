"""Chunked stock folds equal a plain loop, for one hot key and many small ones."""

import random

import pyarrow as pa
import pytest

from stockroom.operators import folds
from stockroom.operators.chains import chunked_fold

SCHEMA = ("g1 long, g2 long, ord1 long, ord2 long, op long, line long, cutoff long, "
          "kind string, src long, dst long, q long, src0 long, dst0 long")


def _loop(events):
    balances, out = {}, {}
    for g1, g2, seq, kind, q, opening, cutoff in sorted(events, key=lambda e: e[2]):
        b = balances.get((g1, g2), opening)
        need = q if kind == "out" else (-q if kind == "adj" and q < 0 else None)
        failed = need is not None and b < need
        applied = not failed and (cutoff is None or seq <= cutoff)
        if applied:
            b += -q if kind == "out" else q
        balances[(g1, g2)] = b
        out[seq] = (failed, applied, b if applied else None)
    return out


def _events():
    # Made-up stock events: one hot pair with healthy stock and a stretch near
    # zero, some lines past their cut-off, plus small pairs with odd openings.
    rng = random.Random(7)
    events, seq = [], 0
    for i in range(2000):
        seq += rng.randint(1, 3)
        near_zero = 800 <= i < 1100
        kind = rng.choice(("in", "out", "adj"))
        q = rng.randint(1, 500 if near_zero else 60) * 100
        if kind == "adj":
            q = rng.choice((q, -q))
        cutoff = seq - 1 if rng.random() < 0.05 else None
        events.append((1, 1, seq, kind, q, 5000, cutoff))
    for key in range(2, 30):
        for _ in range(rng.randint(1, 6)):
            seq += 1
            events.append((key, 9, seq, rng.choice(("in", "out", "adj")),
                           rng.randint(-30, 30) * 100, -200 if key % 3 else 0, None))
    return events


def _as_fold_rows(events):
    rows = []
    for g1, g2, seq, kind, q, opening, cutoff in events:
        out = kind == "out"
        rows.append((g1, g2, seq, seq, seq, seq, cutoff, kind, g2 if out else None,
                     None if out else g2, q, opening if out else None, None if out else opening))
    return rows


@pytest.mark.parametrize("chunk_rows", [16, 100, 10000])
def test_chunked_fold_equals_loop(spark, chunk_rows):
    events = _events()
    df = spark.createDataFrame(_as_fold_rows(events), SCHEMA)
    got = {r.op: (r.failed, r.applied, r.after)
           for r in chunked_fold(df, chunk_rows).collect()}
    assert got == _loop(events)


@pytest.mark.parametrize("run_lines", [1, 3, 512])
def test_fold_of_linked_locations_equals_loop(monkeypatch, run_lines):
    # Made-up lines that take from and add to a few locations, cut into small batches.
    monkeypatch.setattr(folds, "RUN_LINES", run_lines)
    rng = random.Random(run_lines)
    for _ in range(60):
        rows, expected, balances = [], [], {}
        for group in range(rng.randint(1, 8)):
            openings = {site: rng.choice((0, -5, 30, 200)) for site in range(rng.randint(1, 3))}
            for _ in range(rng.randint(1, 25)):
                place, other = rng.choice(list(openings)), rng.choice([None, *openings])
                q, allowed = rng.randint(-3, 40), rng.random() < 0.9
                guarded = other is not None or rng.random() < 0.5
                amount = (-q if guarded else q) if allowed else 0
                for site in openings:
                    balances.setdefault((group, site), openings[site])
                failed = guarded and balances[group, place] < q
                if not failed:
                    balances[group, place] += amount
                expected.append((failed, allowed and not failed, balances[group, place] if allowed and not failed else None))
                if not failed and other is not None:
                    balances[group, other] -= amount
                rows.append({"g1": group, "g2": 0, "op": len(rows), "line": len(rows), "allowed": allowed, "place": place,
                             "other": folds._NOWHERE if other is None else other, "need": q if guarded else folds._NOWHERE,
                             "amount": amount, "opening": openings[place], "other_opening": openings.get(other, 0)})
        got = [(row["failed"], row["applied"], row["after"]) for part in folds._fold(iter(
            pa.Table.from_pylist(rows).to_batches(rng.choice((3, 17, 1000))))) for row in part.to_pylist()]
        assert got == expected
