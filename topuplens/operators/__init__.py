"""DataFrame -> DataFrame transforms: decode, facts, provinces, reports,
counters, stream positions."""
