"""Plain-Python serial replays of the posting rules, one request at a time.

They read small tables straight from Parquet and serve as brute-force
statements of the ordered jobs, independent of Spark.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def stored_balances(root: str) -> dict[tuple[int, int], Decimal]:
    bal: dict[tuple[int, int], Decimal] = defaultdict(lambda: Decimal(0))
    for b in load(root, "stock_balances"):
        bal[(b["product_id"], b["location_id"])] += b["quantity"]
    return bal


def unique_lines(root: str) -> dict[int, list[dict]]:
    seen = {}
    for ln in load(root, "operation_lines"):
        seen[ln["id"]] = ln
    by_op: dict[int, list[dict]] = defaultdict(list)
    for ln in sorted(seen.values(), key=lambda r: r["id"]):
        by_op[ln["operation_id"]].append(ln)
    return by_op


def needs(op: dict) -> bool:
    t = op["operation_type"]
    if t in ("receipt", "adjustment"):
        return op["to_location_id"] is not None
    if t == "delivery":
        return op["from_location_id"] is not None
    if t == "internal":
        return op["from_location_id"] is not None and op["to_location_id"] is not None
    return True


def serial_validations(root: str, types: tuple[str, ...] | None) -> dict[int, tuple]:
    """seq -> (operation_id, outcome, lines_posted) for the first request per operation."""
    ops = {o["id"]: o for o in load(root, "operations")}
    lines = unique_lines(root)
    bal = stored_balances(root)
    first: dict[int, int] = {}
    for r in load(root, "operation_requests"):
        if r["action"] == "validate" and r["operation_id"] is not None:
            op_id = r["operation_id"]
            if op_id not in first or r["seq"] < first[op_id]:
                first[op_id] = r["seq"]
    out = {}
    for op_id, seq in sorted(first.items(), key=lambda kv: kv[1]):
        op = ops.get(op_id)
        if op is None and types is None:
            out[seq] = (op_id, "not_found", 0)
            continue
        if op is None or (types is not None and op["operation_type"] not in types):
            continue
        if op["status"] == "done":
            out[seq] = (op_id, "already_done", 0)
            continue
        if op["status"] == "canceled":
            out[seq] = (op_id, "canceled", 0)
            continue
        if not lines.get(op_id):
            out[seq] = (op_id, "no_lines", 0)
            continue
        if not needs(op):
            out[seq] = (op_id, "missing_location", 0)
            continue
        t, src, dst = op["operation_type"], op["from_location_id"], op["to_location_id"]
        posted, failed = 0, False
        for ln in lines[op_id]:
            p, q = ln["product_id"], ln["quantity"]
            if t in ("delivery", "internal") and bal[(p, src)] < q:
                failed = True
            elif t == "adjustment" and q < 0 and bal[(p, dst)] < -q:
                failed = True
            if failed:
                break
            if t in ("delivery", "internal"):
                bal[(p, src)] -= q
            if t in ("receipt", "internal", "adjustment"):
                bal[(p, dst)] += q
            posted += 1
        out[seq] = (op_id, "insufficient_stock" if failed else "validated", posted)
    return out


# White space of every kind: Python's \s plus Unicode space separators and the BOM.
_WS = "[\\s\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff]"


def _trim(s):
    return re.sub(rf"^{_WS}+|{_WS}+\Z", "", s)


def parse_id(s):
    if s is None:
        return None
    t = _trim(s)
    if re.fullmatch(r"[0-9]+", t) and 1 <= int(t) < 2 ** 63:
        return int(t)
    return None


def parse_qty(s):
    if s is None:
        return None
    t = _trim(s)
    if t == "":
        return Decimal("0.00")
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,2})?", t):
        v = Decimal(t)
        return v if abs(v) < Decimal(10) ** 12 else None
    return None


def serial_adjustments(root: str) -> dict[int, tuple]:
    """seq -> (outcome, product_id, location_id, delta, current_quantity)."""
    products = {p["id"] for p in load(root, "products")}
    locations = {loc["id"] for loc in load(root, "locations")}
    bal = stored_balances(root)
    out = {}
    for r in sorted(load(root, "adjustment_requests"), key=lambda r: r["seq"]):
        p, loc, d = parse_id(r["product_id"]), parse_id(r["location_id"]), parse_qty(r["delta"])
        notes_ok = r["notes"] is None or len(r["notes"]) <= 200
        current = None
        if loc is None or d is None or not notes_ok:
            outcome = "invalid_payload"
        elif d == 0:
            outcome = "zero_delta"
        elif p not in products:
            outcome = "product_not_found"
        elif loc not in locations:
            outcome = "location_not_found"
        elif d < 0 and bal[(p, loc)] < -d:
            outcome = "below_zero"
        else:
            bal[(p, loc)] += d
            current = bal[(p, loc)]
            outcome = "accepted"
        out[r["seq"]] = (outcome, p, loc, d, current)
    return out


def _valid_create(r: dict) -> bool:
    if r["operation_type"] not in ("receipt", "delivery", "internal", "adjustment"):
        return False
    if r["status"] is not None and r["status"] not in ("draft", "waiting", "ready"):
        return False
    for loc in (r["from_location_id"], r["to_location_id"]):
        if loc is not None and parse_id(loc) is None:
            return False
    lines = r["lines"] or []
    if not lines:
        return False
    return all(parse_id(e["product_id"]) is not None and parse_qty(e["quantity"]) is not None
               for e in lines)


def serial_request_log(root: str) -> dict[int, tuple]:
    """seq -> (action, operation_id, outcome, lines_posted), serving requests one by one."""
    ops = {o["id"]: dict(o) for o in load(root, "operations")}
    lines = unique_lines(root)
    bal = stored_balances(root)
    next_op = max(ops) if ops else 0
    tried: set[int] = set()
    out = {}
    for r in sorted(load(root, "operation_requests"), key=lambda r: r["seq"]):
        action, op_id = r["action"], r["operation_id"]
        if action == "create":
            if _valid_create(r):
                next_op += 1
                ops[next_op] = {
                    "operation_type": r["operation_type"], "status": r["status"] or "draft",
                    "from_location_id": parse_id(r["from_location_id"]),
                    "to_location_id": parse_id(r["to_location_id"])}
                lines[next_op] = [{"product_id": parse_id(e["product_id"]),
                                   "quantity": parse_qty(e["quantity"])} for e in r["lines"]]
                out[r["seq"]] = (action, next_op, "created", None)
            else:
                out[r["seq"]] = (action, None, "invalid_payload", None)
        elif action == "status":
            if r["status"] not in ("draft", "waiting", "ready", "done", "canceled"):
                outcome = "invalid_status"
            elif op_id not in ops:
                outcome = "not_found"
            else:
                ops[op_id]["status"] = r["status"]
                outcome = "applied"
            out[r["seq"]] = (action, op_id, outcome, None)
        elif action == "validate":
            if op_id is not None and op_id in tried:
                out[r["seq"]] = (action, op_id, "repeated", None)
                continue
            if op_id is not None:
                tried.add(op_id)
            op = ops.get(op_id)
            if op is None:
                out[r["seq"]] = (action, op_id, "not_found", 0)
                continue
            if op["status"] == "done":
                out[r["seq"]] = (action, op_id, "already_done", 0)
                continue
            if op["status"] == "canceled":
                out[r["seq"]] = (action, op_id, "canceled", 0)
                continue
            if not lines.get(op_id):
                out[r["seq"]] = (action, op_id, "no_lines", 0)
                continue
            if not needs(op):
                out[r["seq"]] = (action, op_id, "missing_location", 0)
                continue
            t, src, dst = op["operation_type"], op["from_location_id"], op["to_location_id"]
            posted, failed = 0, False
            for ln in lines[op_id]:
                p, q = ln["product_id"], ln["quantity"]
                if t in ("delivery", "internal") and bal[(p, src)] < q:
                    failed = True
                elif t == "adjustment" and q < 0 and bal[(p, dst)] < -q:
                    failed = True
                if failed:
                    break
                if t in ("delivery", "internal"):
                    bal[(p, src)] -= q
                if t in ("receipt", "internal", "adjustment"):
                    bal[(p, dst)] += q
                posted += 1
            if not failed:
                op["status"] = "done"
            out[r["seq"]] = (action, op_id, "insufficient_stock" if failed else "validated",
                             posted)
        else:
            out[r["seq"]] = (action, op_id, "unknown_action", None)
    return out
