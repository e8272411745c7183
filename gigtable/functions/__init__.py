"""Column -> Column building blocks. Every function here is a built-in Spark expression,
so it runs inside whole-stage code generation and never calls Python per row."""
