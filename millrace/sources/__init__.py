"""Loaders from raw tables to typed DataFrames."""
