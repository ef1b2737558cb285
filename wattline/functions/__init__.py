"""Column-expression helpers: calendar parts, seasons, rounding, statistics."""
