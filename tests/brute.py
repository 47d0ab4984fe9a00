"""Plain-Python statements of the rules, used as brute-force checks in tests.

They run row by row on small inputs and share no code with the library.
"""

from __future__ import annotations

import math
import re

_TS = re.compile(r"[+-]?[0-9]+")
_TEMP = re.compile(r"[+-]?(?:NaN|Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)")


def java_split(s: str, sep: str) -> list[str]:
    """Java's String.split with a literal one-character separator."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim(s: str) -> str:
    start, end = 0, len(s)
    while start < end and ord(s[start]) <= 32:
        start += 1
    while end > start and ord(s[end - 1]) <= 32:
        end -= 1
    return s[start:end]


def parse_line(line: str):
    """Return (reason, id, timestamp, temperature); reason is None for good lines."""
    f = java_split(line, ",")
    if len(f) < 3:
        return ("too_few_fields", None, None, None)
    if not _TS.fullmatch(f[1]) or not (-(2 ** 63) <= int(f[1]) < 2 ** 63):
        return ("bad_timestamp", None, None, None)
    t = java_trim(f[2])
    if not _TEMP.fullmatch(t):
        return ("bad_temperature", None, None, None)
    body = t.lstrip("+-")
    if body == "NaN":
        v = math.nan
    elif body == "Infinity":
        v = -math.inf if t.startswith("-") else math.inf
    else:
        v = float(t)
    return (None, f[0], int(f[1]), v)


def java_double(x: float) -> str:
    """Java's Double.toString for the shortest round-trip digits."""
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    r = repr(abs(x))
    m = re.fullmatch(r"(\d+)(?:\.(\d+))?(?:e([+-]\d+))?", r)
    int_part, frac, exp = m.group(1), m.group(2) or "", int(m.group(3) or 0)
    digits = (int_part + frac).lstrip("0")
    point = len(int_part) + exp  # decimal point position relative to digits of int_part+frac
    lead_zeros = len(int_part + frac) - len((int_part + frac).lstrip("0"))
    point -= lead_zeros
    digits = digits.rstrip("0") or "0"
    a = abs(x)
    if 1e-3 <= a < 1e7:
        if point <= 0:
            s = "0." + "0" * (-point) + digits
        elif point >= len(digits):
            s = digits + "0" * (point - len(digits)) + ".0"
        else:
            s = digits[:point] + "." + digits[point:]
        return sign + s
    e = point - 1
    mant = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mant}E{e}"


def _key(t):
    """Sort key with NaN above every number."""
    return (1, 0.0) if math.isnan(t) else (0, t)


def rolling(rows, mode):
    """rows: (seq, id, ts, temp) in any order -> {seq: output tuple} for max / reduce / max_by."""
    state = {}
    out = {}
    for seq, k, ts, t in sorted(rows):
        if k not in state:
            state[k] = {"first_ts": ts, "max": t, "best": (seq, ts, t)}
        else:
            s = state[k]
            if _key(t) > _key(s["max"]):
                s["max"] = t
            if _key(t) > _key(s["best"][2]):
                s["best"] = (seq, ts, t)
        s = state[k]
        if mode == "max":
            out[seq] = (k, s["first_ts"], s["max"])
        elif mode == "reduce":
            out[seq] = (k, ts, s["max"])
        else:
            out[seq] = (k, *s["best"])
    return out


def running_count(rows):
    """rows: (order, key) -> {order: count}."""
    seen = {}
    out = {}
    for o, k in sorted(rows):
        seen[k] = seen.get(k, 0) + 1
        out[o] = seen[k]
    return out


def last_n(rows, n):
    hist = {}
    out = {}
    for seq, k, t in sorted(rows):
        h = hist.setdefault(k, [])
        h.append(t)
        out[seq] = list(h[-n:])
    return out


def count_window_avg(rows, size=10, slide=2):
    hist = {}
    out = {}
    for seq, k, t in sorted(rows):
        h = hist.setdefault(k, [])
        h.append(t)
        if len(h) % slide == 0:
            w = h[-size:]
            s = 0.0
            for v in w:
                s += v
            out[seq] = (k, s / len(w))
    return out


def classify(rows, size_ms=15000, delay_ms=2000, lateness_ms=60000):
    """rows: (seq, id, ts_seconds, temp) -> {seq: (end, wm, class)}."""
    out = {}
    best = None
    for seq, k, ts, t in sorted(rows):
        T = ts * 1000
        e = T - (T % size_ms) + size_ms
        wm = None if best is None else best - delay_ms
        if wm is None or wm < e - 1:
            c = "on_time"
        elif wm < e - 1 + lateness_ms:
            c = "late_accepted"
        else:
            c = "too_late"
        out[seq] = (e, wm, c)
        best = T if best is None else max(best, T)
    return out


def firings(rows, size_ms=15000, delay_ms=2000, lateness_ms=60000):
    """Row-at-a-time model of the allowed-lateness window: list of firing tuples
    (id, end, fire_seq, late, seq, ts, temp)."""
    windows = {}  # (id, end) -> {"rows": [...], "fired": bool}
    out = []
    best = None

    def coldest(rs):
        return min(rs, key=lambda r: (_key(r[3]), r[0]))

    import heapq
    pending = []  # heap of (end, id) for windows holding on-time rows, not yet fired
    for seq, k, ts, t in sorted(rows):
        T = ts * 1000
        e = T - (T % size_ms) + size_ms
        wm = None if best is None else best - delay_ms
        if wm is None or wm < e - 1:
            w = windows.setdefault((k, e), {"rows": [], "fired": False})
            if not w["rows"]:
                heapq.heappush(pending, (e, k))
            w["rows"].append((seq, k, ts, t))
        elif wm < e - 1 + lateness_ms:
            w = windows.setdefault((k, e), {"rows": [], "fired": False})
            w["rows"].append((seq, k, ts, t))
            w["fired"] = True
            c = coldest(w["rows"])
            out.append((k, e, seq, True, c[0], c[2], c[3]))
        best = T if best is None else max(best, T)
        wm = best - delay_ms
        while pending and pending[0][0] - 1 <= wm:
            ee, kk = heapq.heappop(pending)
            w = windows[(kk, ee)]
            if not w["fired"]:
                w["fired"] = True
                c = coldest(w["rows"])
                out.append((kk, ee, seq, False, c[0], c[2], c[3]))
    for ee, kk in pending:
        w = windows[(kk, ee)]
        if not w["fired"]:
            c = coldest(w["rows"])
            out.append((kk, ee, None, False, c[0], c[2], c[3]))
    return out
