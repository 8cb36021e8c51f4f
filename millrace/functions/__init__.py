"""Column expressions shared across loaders and operators."""
