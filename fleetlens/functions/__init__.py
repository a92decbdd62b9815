"""Column-level functions (pure Spark expressions)."""
