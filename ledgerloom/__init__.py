"""ledgerloom: a trading match engine's SQL log turned into typed ledgers, on Spark.

The engine logs every ledger write as a SQL ``INSERT`` statement. ledgerloom reads
those log messages from a topic, a table dump or compressed text archives, keeps
the messages with the accepted ``INSERT`` shape, splits them into statements,
routes each statement to one of three ledgers (balance changes, finished orders,
deals), parses the values by position into exact types, and appends the rows to
a relational database or keeps them current in streaming snapshots. It also
ships the reports a data team runs over the log and the ledger tables: topic
health, ingest coverage, market statistics, user activity and integrity checks.

Every job is a Spark DataFrame plan built from built-in expressions, so the
same code runs on a laptop and on a large cluster.
"""

__all__ = ["ledgers"]
