"""DataFrame operators parameterized by keys, sort orders, metrics and thresholds."""
