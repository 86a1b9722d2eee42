"""A plain-Python, row-at-a-time model of the pipeline, used only as a test oracle.

It re-states the rules directly (json module, Decimal, sequential folds) so the
Spark jobs can be checked against an independent, obviously-sequential version.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

INITIAL_TIME = dt.datetime(2025, 12, 31)


class _Dup(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def parse_object(line):
    """The object of a line that is one JSON object without repeated keys, else None."""
    try:
        arr = json.loads("[" + line + "]", object_pairs_hook=_pairs)
    except (ValueError, _Dup):
        return None
    if len(arr) != 1 or not isinstance(arr[0], dict):
        return None
    return arr[0]


def json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def bronze_row(line, spec):
    """Expected bronze columns of one change line."""
    obj = parse_object(line)
    cols = spec.column_names
    if obj is None:
        return dict({c: None for c in cols}, op="INSERT", _rescued_data=None,
                    _corrupt_record=line)
    out, rescued = {}, {}
    for c in cols:
        t = spec.bronze_types.get(c, "string")
        v = obj.get(c)
        if t == "string":
            out[c] = json_text(v)
        elif v is None:
            out[c] = None
        elif t == "bigint" and _is_int(v):
            out[c] = v
        elif t == "double" and _is_num(v):
            out[c] = float(v)
        else:
            out[c] = None
            rescued[c] = v
    for k, v in obj.items():
        if k not in cols and k != "op":
            rescued[k] = v
    op = json_text(obj.get("op"))
    out["op"] = "INSERT" if op is None else op
    out["_rescued_data"] = rescued or None
    out["_corrupt_record"] = None
    return out


def to_bigint(v):
    if v is None:
        return None
    if isinstance(v, int):
        return v
    s = str(v).strip()
    if re.fullmatch(r"[+-]?\d+", s):
        n = int(s)
        return n if -2**63 <= n < 2**63 else None
    return None


def to_money(v):
    if v is None:
        return None
    try:
        d = Decimal(repr(v)) if isinstance(v, float) else Decimal(str(v).strip())
        if not d.is_finite():
            return None
        q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return q if abs(q) < Decimal(10) ** 8 else None


def to_date(v):
    if v is None:
        return None
    s = str(v).strip()
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?", s):
        return None
    try:
        return dt.date.fromisoformat(s[:10])
    except ValueError:
        return None


def cast(v, type_name):
    if type_name == "bigint":
        return to_bigint(v)
    if type_name.startswith("decimal"):
        return to_money(v)
    if type_name == "date":
        return to_date(v)
    return v


def text(v):
    if isinstance(v, Decimal):
        return f"{v:.2f}"
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def record_hash(row, columns):
    s = "||".join(text(row[c]) for c in columns if row[c] is not None)
    return hashlib.sha256(s.encode("utf-8")).hexdigest()


def fails(row, spec):
    if row["op"] == "DELETE":
        return row[spec.key] is None
    if any(row[c] is None for c in spec.required):
        return True
    return any(row[c] is not None and row[c] < 0 for c in spec.non_negative)


def change_log(src_rows, lines, spec):
    """(log, quarantined_count, duplicate_count) with events in arrival order."""
    events = []
    for r in src_rows:
        e = {c: cast(r[c], t) for c, t in spec.columns}
        e.update(op="INSERT", file_path=None, file_ts=None, line_no=None, bad=False, phase=0)
        events.append(e)
    for ln in sorted(lines, key=lambda x: (x["file_ts"], x["file_path"], x["line_no"])):
        b = bronze_row(ln["line"], spec)
        e = {c: cast(b[c], t) for c, t in spec.columns}
        e.update(op=b["op"], file_path=ln["file_path"], file_ts=ln["file_ts"],
                 line_no=ln["line_no"], phase=1,
                 bad=b["_corrupt_record"] is not None or b["_rescued_data"] is not None)
        events.append(e)
    quarantined = 0
    valid = []
    for e in events:
        if e["bad"] or fails(e, spec):
            quarantined += 1
            continue
        e["record_hash"] = record_hash(e, spec.hash_columns)
        valid.append(e)
    # Initial rows: their mutual order is open; order them by hash like the job.
    valid.sort(key=lambda e: (e["phase"], e["file_ts"] or dt.datetime.min, e["file_path"] or "",
                              e["line_no"] or 0, e["record_hash"]))
    seen, log = set(), []
    for e in valid:
        k = (e["record_hash"], e["op"])
        if k in seen:
            continue
        seen.add(k)
        e["is_deleted"] = e["op"] == "DELETE"
        log.append(e)
    return log, quarantined, len(valid) - len(log)


def fold(log, spec, state=None, rejected=None):
    """Sequential apply of change-log events; returns {key: state row}."""
    state = {} if state is None else state
    cols = spec.column_names
    for e in log:
        k, op = e[spec.key], e["op"]
        reason = None
        if op not in ("INSERT", "UPDATE", "DELETE"):
            reason = "UNKNOWN_OP"
        elif op == "INSERT":
            if k in state:
                reason = "KEY_EXISTS"
            else:
                state[k] = dict({c: e[c] for c in cols}, op="INSERT", is_deleted=False,
                                record_hash=e["record_hash"])
        elif k not in state:
            reason = "UNKNOWN_KEY"
        elif op == "UPDATE":
            if state[k]["record_hash"] == e["record_hash"]:
                reason = "NO_CHANGE"
            else:
                state[k] = dict({c: e[c] for c in cols}, op="UPDATE", is_deleted=False,
                                record_hash=e["record_hash"])
        elif state[k]["is_deleted"]:
            reason = "NO_CHANGE"
        else:
            state[k] = dict(state[k], op="DELETE", is_deleted=True)
        if reason and rejected is not None:
            rejected.append((spec.name, k, op, reason, e["file_path"], e["line_no"]))
    return state


def scd2_history(log, spec):
    """Versions from per-batch state comparison: list of dicts."""
    batches = {}
    for e in log:
        b = (0, INITIAL_TIME, "") if e["phase"] == 0 else (1, e["file_ts"], e["file_path"])
        batches.setdefault(b, []).append(e)
    state, versions, current = {}, [], {}
    for b in sorted(batches):
        before = {k: dict(v) for k, v in state.items()}
        fold(batches[b], spec, state)
        t = b[1]
        for k, s in state.items():
            if k in before and before[k] == s:
                continue
            if k in current:
                current[k]["effective_to"] = t
                del current[k]
            if s["op"] != "DELETE":
                v = dict({c: s[c] for c in spec.dimension_columns}, effective_from=t,
                         effective_to=None)
                versions.append(v)
                current[k] = v
    return versions


def history_from_log(log, spec):
    """Versions straight from logged events (no hash guard): list of dicts."""
    current, versions = {}, []
    for e in log:
        k, op = e[spec.key], e["op"]
        t = INITIAL_TIME if e["phase"] == 0 else e["file_ts"]
        if op not in ("INSERT", "UPDATE", "DELETE"):
            continue
        if op == "INSERT" and k in current:
            continue
        if op in ("UPDATE", "DELETE") and k in current:
            current.pop(k)["effective_to"] = t
        if op in ("INSERT", "UPDATE"):
            v = dict({c: e[c] for c in spec.dimension_columns}, effective_from=t,
                     effective_to=None, file_path=e["file_path"], line_no=e["line_no"])
            versions.append(v)
            current[k] = v
    return versions


def repair(src_rows, lines, spec):
    """{(file_path, line_no): (error_category, status, key, record_hash)} for change lines."""
    out, candidates = {}, []
    for ln in sorted(lines, key=lambda x: (x["file_ts"], x["file_path"], x["line_no"])):
        b = bronze_row(ln["line"], spec)
        row = {c: cast(b[c], t) for c, t in spec.columns}
        row["op"] = b["op"]
        if b["_corrupt_record"] is not None:
            category = "CORRUPT_RECORD"
        elif b["_rescued_data"] is not None:
            category = "SCHEMA_DRIFT"
        elif fails(row, spec):
            category = "RULE_VIOLATION"
        else:
            continue
        pos = (ln["file_path"], ln["line_no"])
        rescued = b["_rescued_data"]
        if rescued is not None:
            for c, t in spec.columns:
                if row[c] is None and rescued.get(c) is not None:
                    raw = json_text(rescued[c])
                    if c in spec.repair_trim:
                        raw = raw.strip()
                    row[c] = cast(raw, t)
            ok = not fails(row, spec) and all(row[c] is not None for c in spec.repair_required
                                              if row["op"] != "DELETE")
            if ok:
                candidates.append((pos, row))
        out[pos] = [category, "INVALID", row[spec.key], None]
    seen = set()
    for pos, row in candidates:
        if row[spec.key] in seen:
            continue
        seen.add(row[spec.key])
        out[pos][1] = "FIXED"
        out[pos][3] = record_hash(row, spec.hash_columns)
    return {k: tuple(v) for k, v in out.items()}
