"""Column expressions and the per-file parse helper."""
