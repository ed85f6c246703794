"""Column expressions for parsing and cleaning raw values. All use Spark built-ins, and none fails on invalid input."""
