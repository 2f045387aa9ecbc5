"""Plain-Python evaluation of equations, written from the rules, for tests only."""

from __future__ import annotations

import re
from decimal import Decimal

WIDE = re.compile(r"[A-Za-z][A-Za-z£]*[0-9][A-Za-z0-9]*")
SCOPE_NAME = re.compile(r"[A-Za-z0-9]+[ \t\r\n\f\v]*\(")
FULL_DIMS = ("table_c", "boxc", "row_map", "col", "z", "met", "cud", "tya",
             "mcy", "bas", "cps", "rcp", "rpr", "mcb")
TEMPLATE_DIMS = ("table_c", "met", "cud", "mcy", "bas", "cps", "rcp", "rpr", "mcb")


def clean(text):
    if text is None:
        return None
    return " ".join(text.split())


def strip_label(v):
    if v is None:
        return None
    if v.rstrip().endswith(")") and "(" in v:
        return v[: v.index("(")].rstrip()
    return v


def codes_of(text):
    if text is None:
        return []
    return WIDE.findall(SCOPE_NAME.sub("(", clean(text)))


def balanced(text):
    depth = {"(": 0, "[": 0}
    close = {")": "(", "]": "["}
    for ch in text:
        if ch in depth:
            depth[ch] += 1
        elif ch in close:
            depth[close[ch]] -= 1
            if depth[close[ch]] < 0:
                return False
    return all(v == 0 for v in depth.values())


def current(equations):
    """name -> text of the row with the highest (file_name, line_no)."""
    best = {}
    for r in equations:
        key = (r["file_name"], r["line_no"])
        name = r["aggregate_names"]
        if name not in best or key > best[name][0]:
            best[name] = (key, r["equations"])
    return {n: t for n, (_, t) in best.items()}


def status(text, mapped):
    if text is None:
        return "invalid"
    codes = codes_of(text)
    if clean(text) == "" or not codes or not balanced(text):
        return "invalid"
    if re.search(r"[-*/]", text):
        return "not_simple"
    distinct = set(codes)
    hit = distinct & mapped
    if not hit:
        return "unmapped"
    return "partial" if hit != distinct else "ok"


def scope_of(text):
    if text is None:
        return None
    for s in ("BSOC", "HSBB"):
        if s in text:
            return s
    return None


def evaluate(equations, mapping, positions, profile="full", bank_groups=()):
    """name -> (value, status) under the full or template rule."""
    mapped = {m["boxc"] for m in mapping}
    members = {}
    for g in bank_groups:
        members.setdefault(g["group_name"], set()).add(g["member"])
    dims = FULL_DIMS if profile == "full" else TEMPLATE_DIMS
    val = (lambda v: v) if profile == "full" else strip_label
    out = {}
    for name, text in current(equations).items():
        st = status(text, mapped)
        if st not in ("ok", "partial"):
            out[name] = (None, st)
            continue
        codes = set(codes_of(text))
        boxes = [m for m in mapping if m["boxc"] in codes]
        sets = {d: {val(b[d]) for b in boxes if b[d] is not None} for d in dims}
        scope = scope_of(text) if profile == "template" else None
        total, hit = Decimal(0), False
        for p in positions:
            if any(p[d] is None or val(p[d]) not in sets[d] for d in dims):
                continue
            if scope is not None and p["bank_group"] not in members.get(scope, set()):
                continue
            if p["sum_numeric_position"] is not None:
                total += p["sum_numeric_position"]
                hit = True
        out[name] = (total if hit else None, st)
    return out


TERM = re.compile(r"([+-]?)\s*(" + WIDE.pattern + r")")
SUM = WIDE.pattern + r"(?:\s*[+-]\s*" + WIDE.pattern + r")*"


def medium_factors(text):
    """[(role, group, [(sign, code)])] for an accepted text, or None.

    Written as a small recursive-descent reader, independent of the regular
    expressions the library uses.
    """
    if text is None:
        return None
    s = clean(text)
    if s == "":
        return None

    def signed_sum(body):
        body = body.strip()
        if not re.fullmatch(SUM, body):
            return None
        return [(-1 if sign == "-" else 1, code) for sign, code in TERM.findall(body)]

    plain = signed_sum(s)
    if plain is not None:
        return [("numerator", None, plain)]
    factors, pos, op = [], 0, None
    while pos < len(s):
        while pos < len(s) and s[pos] == " ":
            pos += 1
        if factors:
            if pos >= len(s) or s[pos] not in "*/":
                return None
            op = s[pos]
            pos += 1
            while pos < len(s) and s[pos] == " ":
                pos += 1
        if pos >= len(s):
            return None
        if s[pos] == "(":
            end = s.find(")", pos)
            if end < 0:
                return None
            terms, group, pos = signed_sum(s[pos + 1:end]), None, end + 1
        elif s[pos] == "[":
            end = s.find("]", pos)
            if end < 0:
                return None
            m = re.fullmatch(r"\[\s*CountryGroup\s*:\s*([A-Za-z0-9]+)\s*\(([^()]*)\)\s*\]", s[pos:end + 1])
            if not m:
                return None
            terms, group, pos = signed_sum(m.group(2)), m.group(1), end + 1
        else:
            return None
        if terms is None:
            return None
        factors.append(("denominator" if op == "/" else "numerator", group, terms))
    return factors or None


def medium_values(equations, mapping, positions, country_groups):
    """name -> (value, status) for medium evaluation."""
    members = {}
    for g in country_groups:
        members.setdefault(g["group_name"], set()).add(g["country"])
    boxes = {}
    for m in mapping:
        boxes[m["boxc"]] = m
    cache = {}

    def box_value(code, group):
        key = (code, group)
        if key not in cache:
            b = boxes.get(code)
            total = Decimal(0)
            if b is not None:
                for p in positions:
                    if any(b[d] is None or p[d] != b[d] for d in FULL_DIMS):
                        continue
                    if group not in (None, "Total") and p["country"] not in members.get(group, set()):
                        continue
                    if p["sum_numeric_position"] is not None:
                        total += p["sum_numeric_position"]
            cache[key] = total
        return cache[key]

    out = {}
    for name, text in current(equations).items():
        factors = medium_factors(text)
        if factors is None:
            out[name] = (None, "invalid")
            continue
        codes = {c for _, _, terms in factors for _, c in terms}
        hit = codes & set(boxes)
        st = "unmapped" if not hit else ("partial" if hit != codes else "ok")
        if st == "unmapped":
            out[name] = (None, st)
            continue
        num, den, zero = 1.0, 1.0, False
        for role, group, terms in factors:
            v = float(sum((sign * box_value(c, group) for sign, c in terms), Decimal(0)))
            if role == "numerator":
                num *= v
            else:
                zero = zero or v == 0
                den *= v
        out[name] = (None if zero else num / den, st)
    return out
