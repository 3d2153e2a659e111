"""Column expressions for naming, text cleaning and value parsing. All are evaluated in the JVM."""
