"""DataFrame operators: quality rules, skew-aware joins, ranking, ordered scans, sketches, layout."""
