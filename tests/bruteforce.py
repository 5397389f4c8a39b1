"""A plain-Python, character-by-character reading of the ingest rules.

It shares no pattern or expression with the library, so agreement between the
two is evidence that both follow the rules rather than the same mistake.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Context, Decimal

EXACT = Context(prec=200)

WS = " \t\n\x0b\f\r"
LEDGER_NAMES = ("balance_history", "order_history", "user_deal_history")
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
INTEGER = re.compile(r"[+-]?\d+")


def decode(value: bytes | None) -> str | None:
    if value is None:
        return None
    return bytes(value).decode("utf-8", "replace")


def _insert_into_at(s: str, i: int) -> bool:
    return (
        s.startswith("INSERT", i)
        and i + 6 < len(s) and s[i + 6] in WS
        and s.startswith("INTO", i + 7)
        and i + 11 < len(s) and s[i + 11] in WS
    )


def gate(text: str) -> bool:
    n = len(text)
    i = next((k for k in range(1, n) if _insert_into_at(text, k)), None)
    if i is None:
        return False
    p = text.find("(", i + 13)
    if p < 0:
        return False
    q = text.find(")", p + 2)
    if q < 0:
        return False
    v = None
    k = q + 2
    while True:
        k = text.find("VALUES", k)
        if k < 0:
            return False
        if k + 7 < n and text[k + 6] in WS and text[k + 7] == "(":
            v = k + 8
            break
        k += 1
    end = n - 1
    if text.endswith(");"):
        end = n - 2
    elif not text.endswith(")"):
        return False
    return end >= v + 1


def read_literal(s: str, i: int) -> int | None:
    """End (exclusive) of the quoted literal starting at i, or None when unclosed."""
    quote = s[i]
    k = i + 1
    n = len(s)
    while k < n:
        c = s[k]
        if c == "\\":
            k += 2
        elif c == quote:
            if k + 1 < n and s[k + 1] == quote:
                k += 2
            else:
                return k + 1
        else:
            k += 1
    return None


def statements(sql: str) -> list[str]:
    out = []
    pos, n = 0, len(sql)
    while pos < n:
        if _insert_into_at(sql, pos):
            k = pos + 12
            hidden = False
            while k < n:
                c = sql[k]
                if c in "'\"":
                    e = read_literal(sql, k)
                    if e is None:
                        hidden = True
                        break
                    k = e
                elif c == ";" or _insert_into_at(sql, k):
                    break
                else:
                    k += 1
            out.append(sql[pos:k])
            if hidden:
                return out
            pos = k
        elif sql[pos] in "'\"":
            e = read_literal(sql, pos)
            if e is None:
                return out
            pos = e
        else:
            pos += 1
    return out


def route(stmt: str) -> str | None:
    rest = stmt[12:]
    for name in LEDGER_NAMES:
        if rest.startswith(name):
            k = rest.find("VALUES", len(name) + 1)
            if k >= 0 and k + 6 < len(rest):
                return name
            return None
    return None


def tuple_body(stmt: str) -> str | None:
    v = stmt.find("VALUES")
    if v < 0:
        return None
    p = stmt.find("(", v + 6)
    if p < 0:
        return None
    k, n = p + 1, len(stmt)
    while k < n:
        c = stmt[k]
        if c in "'\"":
            e = read_literal(stmt, k)
            if e is None:
                return None
            k = e
        elif c == "(":
            return None
        elif c == ")":
            if all(ch in WS for ch in stmt[k + 1:]):
                return stmt[p + 1:k]
            return None
        else:
            k += 1
    return None


def split(body: str) -> list[str]:
    pieces, start, k, n = [], 0, 0, len(body)
    while k < n:
        c = body[k]
        if c in "'\"":
            k = read_literal(body, k)
        elif c == ",":
            pieces.append(body[start:k])
            start = k = k + 1
        else:
            k += 1
    pieces.append(body[start:])
    return [p.strip(" \t\r\n") for p in pieces]


class Bad(Exception):
    pass


def _is_null(x):
    return x.lower() == "null"


def _unescape(inner: str) -> str:
    out, k = [], 0
    while k < len(inner):
        c = inner[k]
        if c == "\\" and k + 1 < len(inner) and inner[k + 1] in "'\"\\":
            out.append(inner[k + 1])
            k += 2
        elif c == "'" and k + 1 < len(inner) and inner[k + 1] == "'":
            out.append("'")
            k += 2
        else:
            out.append(c)
            k += 1
    return "".join(out)


def to_string(x):
    if x and x[0] in "'\"" and read_literal(x, 0) == len(x):
        return _unescape(x[1:-1])
    if _is_null(x):
        return None
    return x


def to_detail(x):
    s = to_string(x)
    if s is None:
        return None
    a, b = s.find("{"), s.rfind("}")
    if a < 0 or b < a:
        raise Bad
    return s[a:b + 1]


def to_double(x):
    if _is_null(x):
        return None
    if not NUMBER.fullmatch(x):
        raise Bad
    return float(x)


def to_int(x):
    if _is_null(x):
        return None
    if not INTEGER.fullmatch(x) or not -(2**31) <= int(x) < 2**31:
        raise Bad
    return int(x)


def to_money(x):
    if _is_null(x):
        return None
    if not NUMBER.fullmatch(x):
        raise Bad
    d = Decimal(x).quantize(Decimal("1e-18"), rounding=ROUND_HALF_UP, context=EXACT)
    if abs(d) >= Decimal(10) ** 20:
        raise Bad
    return d


def to_big_id(x):
    if _is_null(x):
        return None
    if not INTEGER.fullmatch(x) or abs(int(x)) >= 10**38:
        raise Bad
    return Decimal(int(x))


KINDS = {"double": to_double, "int": to_int, "string": to_string, "detail": to_detail, "money": to_money, "bigid": to_big_id}

SPECS = {
    "balance_history": (8, [("double", 0), ("int", 1), ("string", 2), ("string", 3), ("money", 4), ("money", 5), ("detail", 6), ("string", -1)]),
    "order_history": (16, [("double", 1), ("double", 2), ("int", 3), ("string", 4), ("string", 5), ("int", 6), ("int", 7)]
                      + [("money", i) for i in range(8, 15)] + [("string", 15)]),
    "user_deal_history": (17, [("double", 0), ("int", 1), ("int", 2), ("string", 3), ("bigid", 4), ("bigid", 5), ("bigid", 6), ("int", 7), ("int", 8)]
                          + [("money", i) for i in range(9, 14)] + [("string", 14), ("string", 15), ("string", 16)]),
}


def parse(ledger: str, stmt: str):
    """(row tuple, None) or (None, reason)."""
    body = tuple_body(stmt)
    if body is None:
        return None, "no_tuple"
    fields = split(body)
    arity, spec = SPECS[ledger]
    if len(fields) < arity:
        return None, "arity"
    try:
        return tuple(KINDS[kind](fields[pos]) for kind, pos in spec), None
    except Bad:
        return None, "bad_field"


def message_statements(value: bytes | None):
    """(stmt_idx, stmt) of a record, or nothing when it fails the gate."""
    text = decode(value)
    if not text or not gate(text):
        return []
    sql = text[text.index("INSERT"):]
    return list(enumerate(statements(sql)))


def ledger_rows(records, ledger: str):
    rows, rejects = [], []
    for value in records:
        for idx, stmt in message_statements(value):
            if route(stmt) != ledger:
                continue
            row, reason = parse(ledger, stmt)
            if row is None:
                rejects.append((decode(value), idx, ledger, reason))
            else:
                rows.append(row)
    return rows, rejects
