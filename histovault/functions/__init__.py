"""Column-level helpers: periods, surrogate keys, period text and temporal filters."""
