"""Column expressions: each function takes Columns and returns a Column, so it runs
inside Spark's generated code with no Python in the hot path."""
