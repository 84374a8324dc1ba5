"""Column expressions made of built-in functions. None of them depends on the session's time zone."""
