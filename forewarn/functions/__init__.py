"""Column expressions that run in the JVM, are ANSI-safe and do not depend on the session time zone."""
