"""DataFrame -> DataFrame operators: the log parsing chain and reusable plan pieces."""
