"""Row-level rules as built-in Spark expressions.

Every helper takes column names, or SQL expressions over them, and returns a ``Column``. Helpers do not raise
on invalid data or depend on the session's time zone, locale or ANSI mode.
"""
