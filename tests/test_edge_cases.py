"""Each parsing decision on hand-made messages: the gate, splitting, routing, values and rejects.

All messages here are made up for the test.
"""

from decimal import Decimal

import pytest

from ledgerloom import ledgers as L
from ledgerloom.plans import ingest
from tests.conftest import make_records

B = ("INSERT INTO balance_history (c) VALUES (1700000000.25, 7, 'BTC', 'trade', -0.5, 12.75, "
     "'{\"m\": \"BTCUSDT\", \"i\": 9}', 'available')")
O = ("INSERT INTO order_history (c) VALUES (901, 1700000000.25, 1700000003.5, 7, 'BTCUSDT', 'api', 1, 2, "
     "30000.5, 0.5, 0.002, 0.001, 0.4, 12000.2, 24.0004, 'web')")
D = ("INSERT INTO user_deal_history (c) VALUES (1700000003.5, 7, 8, 'BTCUSDT', 5001, 901, 902, 2, 1, 30000.5, "
     "0.4, 12000.2, 0.0008, 12.0002, 'web', 'BTC', 'USDT')")

# (name, message template, from, to, expected outcomes in statement order, (field, value) of the first row)
CASES = [
    ("noise", "heartbeat ok", None, None, [], None),
    ("no prefix", "<B>;", None, None, [], None),
    ("trailing newline", "log <B>;\n", None, None, [], None),
    ("trailing text", "log <B>; heartbeat;", None, None, [], None),
    ("lower case", "log <B>;", "INSERT INTO", "insert into", [], None),
    ("no space after keyword", "log <B>;", "VALUES (", "VALUES(", [], None),
    ("no column list", "log <B>;", "(c) VALUES", "VALUES", [], None),
    ("multi-line", "log\n<B>;", ", 'BTC'", ",\n'BTC'", ["B"], ("asset", "BTC")),
    ("table suffix", "log <B>;", "_history", "_history_7", ["B"], ("user_id", 7)),
    ("unknown table", "log <B>;", "balance_history", "audit", [], None),
    ("order value 0 skipped", "log <O>;", None, None, ["O"], ("create_time", 1700000000.25)),
    ("surplus value", "log <O>;", "'web'", "'web', 5", ["O"], ("platform", "web")),
    ("mixed ledgers", "log <B>;<O>; <D>;", None, None, ["B", "O", "D"], None),
    ("duplicates, no separator", "log <B><B>", None, None, ["B", "B"], None),
    ("keyword in a string", "log <O>;", "'api'", "'a; INSERT INTO b'", ["O"], ("source", "a; INSERT INTO b")),
    ("semicolon ending", "log <B>;", None, None, ["B"], ("btype", "available")),
    ("bare ending", "log <D>", None, None, ["D"], ("deal_stock", "USDT")),
    ("comma in a string", "log <O>;", "'api'", "'api, (v2)'", ["O"], ("source", "api, (v2)")),
    ("flat detail", "log <B>", None, None, ["B"], ("detail", '{"m": "BTCUSDT", "i": 9}')),
    ("nested detail", "log <B>", '"BTCUSDT"', '{"a": 1}', ["B"], ("detail", '{"m": {"a": 1}, "i": 9}')),
    ("detail without braces", "log <B>", '{"m": "BTCUSDT", "i": 9}', "text", ["bad_field"], None),
    ("escapes", "log <O>;", "'api'", "'a''b\\'c\\\\d'", ["O"], ("source", "a'b'c\\d")),
    ("double quotes, non-ASCII", "log <O>;", "'api'", '"交易"', ["O"], ("source", "交易")),
    ("empty string", "log <O>;", "'api'", "''", ["O"], ("source", "")),
    ("two tuples", "log <O>, (1, 2);", None, None, ["no_tuple"], None),
    ("unclosed quote", "log <O>;", "'web'", "'web", ["no_tuple"], None),
    ("unclosed quote hides next statement", "log <O>;<B>;", "'web'", "'web", ["no_tuple"], None),
    ("null", "log <O>;", "'api'", "NULL", ["O"], ("source", None)),
    ("too few values", "log <D>;", "'BTC', 'USDT'", "'BTC'", ["arity"], None),
    ("quoted number", "log <B>;", "12.75", "'12.75'", ["bad_field"], None),
    ("integer overflow", "log <B>;", ", 7,", ", 2147483648,", ["bad_field"], None),
    ("fractional id", "log <D>;", "5001", "1.5", ["bad_field"], None),
    ("money overflow", "log <B>;", "12.75", "1e20", ["bad_field"], None),
    ("unsigned 64-bit id", "log <D>;", "5001", "18446744073709551615", ["D"], ("deal_id", Decimal("18446744073709551615"))),
    ("rounding", "log <B>;", "12.75", "0.1234567890123456785", ["B"], ("balance", Decimal("0.123456789012345679"))),
]

LETTER = {L.BALANCE.name: "B", L.ORDER.name: "O", L.DEAL.name: "D"}


def _message(template, old, new):
    text = template.replace("<B>", B).replace("<O>", O).replace("<D>", D)
    if old is not None:
        assert old in text
        text = text.replace(old, new)
    return text


@pytest.fixture(scope="module")
def outcomes(spark):
    records = make_records(spark, [_message(t, a, b) for _, t, a, b, _, _ in CASES])
    found = {}
    for ledger in L.LEDGERS:
        for r in ingest.positioned_ledger(records, ledger).collect():
            found.setdefault(r["offset"], []).append((r["stmt_idx"], LETTER[ledger.name], r.asDict()))
    for r in ingest.reject_rows(records).collect():
        found.setdefault(r["offset"], []).append((r["stmt_idx"], r["reason"], None))
    return {k: sorted(v, key=lambda x: x[0]) for k, v in found.items()}


@pytest.mark.parametrize("index", range(len(CASES)), ids=[c[0] for c in CASES])
def test_case(outcomes, index):
    _, _, _, _, expected, field = CASES[index]
    got = outcomes.get(index, [])
    assert [g[1] for g in got] == expected
    if field is not None:
        name, value = field
        assert got[0][2][name] == value


def test_null_and_empty_values_give_nothing(spark):
    records = make_records(spark, [b"", None])
    assert ingest.ledger_from_records(records, L.BALANCE).count() == 0
    assert ingest.reject_rows(records).count() == 0


def test_invalid_utf8_is_replaced(spark):
    # made-up payload: a valid statement whose asset holds one invalid byte
    payload = ("log " + B + ";").replace("'BTC'", "'B\x00TC'").encode("utf-8").replace(b"\x00", b"\xff")
    rows = ingest.ledger_from_records(make_records(spark, [payload]), L.BALANCE).collect()
    assert [r.asset for r in rows] == ["B�TC"]


def test_stmt_idx_counts_unrouted_statements(spark):
    records = make_records(spark, ["log INSERT INTO operlog_1 (a) VALUES (1);" + B + ";"])
    rows = ingest.positioned_ledger(records, L.BALANCE).select("stmt_idx").collect()
    assert [r.stmt_idx for r in rows] == [1]
    assert ingest.positioned_ledger(records, L.BALANCE).schema["stmt_idx"].dataType.simpleString() == "int"


def test_reject_carries_whole_message(spark):
    text = _message("log <B>;", "12.75", "'12.75'")
    rows = ingest.reject_rows(make_records(spark, [text])).select("text", "ledger", "reason").collect()
    assert [tuple(r) for r in rows] == [(text, "balance_history", "bad_field")]


def test_gate_counts_classify_records(spark):
    msgs = ["heartbeat ok", _message("log <B>;<O>;", None, None), _message("log <D>;", "5001", "1.5"), ""]
    out = ingest.gate_counts(make_records(spark, msgs)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.seen, r.empty, r.passed, r.balance_rows, r.order_rows, r.deal_rows, r.rejects) == (4, 1, 2, 1, 1, 0, 1)
    assert ingest.gate_counts(make_records(spark, msgs)).schema.simpleString().startswith("struct<topic:string,hour:timestamp")


def test_brackets_of_any_depth_stay_in_the_tuple(spark):
    from pyspark.sql import functions as F

    from ledgerloom.operators import statements as S

    def nested(n):
        return "f(" * n + "1, ')('" + ")" * n

    bodies = [f"{nested(n)}, 'a)', {nested(2)}" for n in range(12)]
    head = "INSERT INTO balance_history (`a`, b(10)) VALUES ("
    good = [(f"{head}{b}) \n", b) for b in bodies]
    bad = [f"{head}{b}), (2)" for b in bodies] + [f"{head}{b}" for b in bodies[4:]] + [f"{head}{nested(5)}, 'open)", "INSERT INTO balance_history"]
    rows = spark.createDataFrame([*good, *[(b, None) for b in bad]], "stmt string, want string")
    wrong = rows.select("stmt", "want", S.tuple_body(F.col("stmt")).alias("got")).where("NOT (got <=> want)").collect()
    assert wrong == []
    deep = spark.createDataFrame([(f"INSERT INTO order_history (a, {nested(n)}) VALUES (1)", f"a, {nested(n)}") for n in range(8)], "stmt string, want string")
    assert deep.where(~S.column_list(F.col("stmt")).eqNullSafe(F.col("want"))).count() == 0
