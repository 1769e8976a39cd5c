"""Row-level and aggregate column expressions. None of them operates on a DataFrame."""
