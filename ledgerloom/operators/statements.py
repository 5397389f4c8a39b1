"""From topic records to routed, split statements.

Each step is a narrow transformation (no shuffle) built from built-in
expressions, so it runs inside whole-stage code generation and works the same
on a batch DataFrame and a streaming one:

    records -> decode -> gate -> strip prefix -> statements -> route -> tuple -> fields

Records carry the topic source columns (``topic``, ``partition``, ``offset``,
``timestamp``, ``value`` ...). Positions and the record timestamp are kept
beside every derived row so later jobs can report and deduplicate by them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import patterns as P

POSITION = ["topic", "partition", "offset"]


def decoded_text(value: Column) -> Column:
    """UTF-8 text of a binary payload; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def passes_gate(text: Column) -> Column:
    return text.rlike(P.GATE)


def sql_text(text: Column) -> Column:
    """The message from its first ``INSERT`` to the end."""
    return F.substr(text, F.instr(text, "INSERT"))


def statement_texts(sql: Column) -> Column:
    return F.regexp_extract_all(sql, F.lit(P.STATEMENT), 1)


def ledger_label(stmt: Column) -> Column:
    """The ledger a statement feeds, or "" when its table routes nowhere (one regex pass)."""
    return F.regexp_extract(stmt, P.ROUTE, 1)


def _first_match(text: Column, pattern: str) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def inside_bracket(rest: Column) -> Column:
    """What stands between an opening bracket, which ``rest`` follows, and its closing one, at any depth; null if it never closes."""
    pieces = F.regexp_extract_all(rest, F.lit(P.BRACKET_PIECES), F.lit(0))

    def step(at: Column, piece: Column) -> Column:
        depth = at["depth"] + F.when(piece == "(", 1).when(piece == ")", -1).otherwise(0)
        size = at["size"] + F.when(depth > 0, F.length(piece)).otherwise(0)
        return F.when(at["depth"] == 0, at).otherwise(F.struct(depth.alias("depth"), size.alias("size")))

    start = F.struct(F.lit(1).alias("depth"), F.lit(0).alias("size"))
    return F.aggregate(pieces, start, step, lambda at: F.when(at["depth"] == 0, F.substr(rest, F.lit(1), at["size"])))


def _closed_tuple(stmt: Column) -> Column:
    rest = _first_match(stmt, P.AFTER_VALUES)
    body = inside_bracket(rest)
    return F.when(F.substr(rest, F.length(body) + 2).rlike(r"\A\s*\z"), body)


def tuple_body(stmt: Column) -> Column:
    """The VALUES tuple body, or null when there is no single closed tuple.

    One pattern reads brackets up to three deep. Only statements that it can't read are counted through bracket by bracket.
    """
    return F.coalesce(_first_match(stmt, P.TUPLE), _closed_tuple(stmt))


def column_list(stmt: Column) -> Column:
    """The declared column list as written, or null when there is none or it never closes."""
    return F.coalesce(_first_match(stmt, P.COLUMN_LIST), inside_bracket(_first_match(stmt, P.AFTER_LIST)))


def split_values(body: Column) -> Column:
    """Tuple values cut at unquoted commas and trimmed; quotes stay."""
    pieces = F.regexp_extract_all(F.concat(body, F.lit(",")), F.lit(P.FIELD), 1)
    return F.transform(pieces, lambda x: F.btrim(x, F.lit(P.TRIM_CHARS)))


def spread(records: DataFrame) -> DataFrame:
    """Round-robin the records over the cluster when the source has few splits.

    Parsing is CPU-bound per record. A large log arrives in many splits and is
    left as it is; a source with fewer splits than half the cores (one Parquet
    row group, a few compressed files) would otherwise leave most cores idle,
    which costs more than moving its records once.
    """
    if records.isStreaming:
        return records
    cores = records.sparkSession.sparkContext.defaultParallelism
    splits = records.rdd.getNumPartitions()
    return records if 2 * splits >= cores else records.repartition(cores)


def decode_payload(records: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    return records.select(*keep, decoded_text(F.col("value")).alias("text"))


def messages(records: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """Decoded, non-empty messages (``text``)."""
    return decode_payload(records, keep).where(F.length("text") > 0)


def filter_inserts(records: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """Messages whose whole text has the accepted INSERT shape."""
    return messages(records, keep).where(passes_gate(F.col("text")))


def strip_log_prefix(records: DataFrame, keep: Sequence[str] = POSITION, with_text: bool = False) -> DataFrame:
    gated = filter_inserts(records, keep)
    cols = [*keep, sql_text(F.col("text")).alias("sql")]
    if with_text:
        cols.append("text")
    return gated.select(*cols)


def _gated_statements(text: Column) -> Column:
    """The statements of a message that passes the gate, else null (no rows when exploded).

    The gate sits inside the generator rather than in a filter: Catalyst would
    push a filter below the repartition of ``spread``, back into the scan task.
    """
    ok = (F.length(text) > 0) & passes_gate(text)
    return F.when(ok, statement_texts(sql_text(text)))


def _decoded(records: DataFrame, keep: Sequence[str], with_text: bool) -> DataFrame:
    return records.select(*keep, decoded_text(F.col("value")).alias("text"))


def explode_statements(records: DataFrame, keep: Sequence[str] = POSITION, with_text: bool = False) -> DataFrame:
    """One row per statement of each accepted message: ``stmt_idx`` and ``stmt``."""
    extra = ["text"] if with_text else []
    decoded = _decoded(records, keep, with_text)
    return decoded.select(*keep, *extra, F.posexplode(_gated_statements(F.col("text"))).alias("stmt_idx", "stmt"))


def labelled_statements(records: DataFrame, keep: Sequence[str] = POSITION, with_text: bool = False) -> DataFrame:
    """Every statement with its ledger (null when it routes nowhere).

    The ledger label is computed inside the generator, so filters on it stay
    above the explode and the routing pattern runs once per statement.
    """
    extra = ["text"] if with_text else []
    decoded = _decoded(records, keep, with_text)
    labelled = F.transform(
        _gated_statements(F.col("text")),
        lambda s: F.struct(s.alias("stmt"), ledger_label(s).alias("ledger")),
    )
    return decoded.select(*keep, *extra, F.posexplode(labelled).alias("stmt_idx", "s")).select(
        *keep, *extra, F.col("stmt_idx"), F.nullif(F.col("s.ledger"), F.lit("")).alias("ledger"), F.col("s.stmt").alias("stmt")
    )


def route_statements(records: DataFrame, keep: Sequence[str] = POSITION, with_text: bool = False) -> DataFrame:
    return labelled_statements(records, keep, with_text).where(F.col("ledger").isNotNull())


def extract_values(records: DataFrame, keep: Sequence[str] = POSITION, with_text: bool = False) -> DataFrame:
    extra = ["text"] if with_text else []
    routed = route_statements(records, keep, with_text)
    return routed.select(*keep, *extra, "stmt_idx", "ledger", tuple_body(F.col("stmt")).alias("tuple"))


def split_fields(records: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    tuples = extract_values(records, keep).where(F.col("tuple").isNotNull())
    fields = split_values(F.col("tuple"))
    return tuples.select(*keep, "stmt_idx", "ledger", fields.alias("fields")).withColumn(
        "n", F.size("fields").cast("int")
    )


def every_record_statements(records: DataFrame, keep: Sequence[str] = POSITION, with_text: bool = False) -> DataFrame:
    """Every record with its statements, for counting what the gate and the parser do.

    A record keeps at least one row (``stmt_idx`` null when it has no
    statement); ``empty`` and ``passed`` describe the record; routed
    statements carry ``tuple`` and ``fields`` as in ``tokenized_statements``.
    """
    extra = ["text"] if with_text else []
    text = F.col("text")
    flags = _decoded(records, keep, with_text).select(
        *keep,
        "text",
        (text.isNull() | (F.length(text) == 0)).alias("empty"),
        F.coalesce((F.length(text) > 0) & passes_gate(text), F.lit(False)).alias("passed"),
    )
    routed = F.transform(
        F.when(F.col("passed"), statement_texts(sql_text(text))),
        lambda s: F.struct(s.alias("stmt"), ledger_label(s).alias("ledger")),
    )
    labelled = F.transform(
        routed,
        lambda r: F.struct(
            F.nullif(r["ledger"], F.lit("")).alias("ledger"),
            F.when(r["ledger"] != "", tuple_body(r["stmt"])).alias("tuple"),
        ),
    )
    rows = flags.select(
        *keep, *extra, "empty", "passed", F.posexplode_outer(labelled).alias("stmt_idx", "s")
    ).select(*keep, *extra, "empty", "passed", "stmt_idx", F.col("s.ledger").alias("ledger"), F.col("s.tuple").alias("tuple"))
    return rows.withColumn("fields", F.when(F.col("tuple").isNotNull(), split_values(F.col("tuple"))))


def tokenized_statements(records: DataFrame, keep: Sequence[str] = POSITION, with_text: bool = False) -> DataFrame:
    """Routed statements with ``tuple`` (null for no_tuple) and trimmed ``fields``.

    ``tuple`` feeds both the field split and the reject reason, so the projection
    that cuts it stays separate from the split and the tuple pattern runs once.
    """
    tuples = extract_values(records, keep, with_text)
    extra = ["text"] if with_text else []
    return tuples.select(
        *keep, *extra, "stmt_idx", "ledger", "tuple",
        F.when(F.col("tuple").isNotNull(), split_values(F.col("tuple"))).alias("fields"),
    )
