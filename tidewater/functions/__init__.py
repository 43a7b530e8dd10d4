"""Column expressions. All are built-in Spark expressions, so they run inside
whole-stage code generation and work on batch and streaming DataFrames alike."""
