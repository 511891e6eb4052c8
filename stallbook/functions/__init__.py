"""Column expressions and date helpers. All expressions are evaluated in the JVM."""
