"""Row-level column expressions, evaluated in the JVM unless stated otherwise."""
