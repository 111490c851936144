"""Column expressions. Malformed input returns null regardless of session ANSI mode or time zone."""
