"""Where results go: text archives, relational databases, keyed snapshot tables."""
