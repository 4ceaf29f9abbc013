"""Models trained on ads. Each is a set of tables, fitted by aggregation and applied with joins."""
