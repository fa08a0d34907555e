"""Outputs that are safe to retry: key-value hashes (``kv``), changelog and
replaceable tables and JDBC (``tables``), text files and topics (``text``)."""
