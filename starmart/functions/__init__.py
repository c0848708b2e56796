"""Column expressions that are independent of ANSI mode, locale and session time zone."""
