"""Column expressions shared by the pipelines; all run inside Spark's generated code."""
