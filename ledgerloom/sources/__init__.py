"""Where log records and ledger tables come from: topic, table dumps, archives."""
