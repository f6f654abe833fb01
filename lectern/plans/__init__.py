"""Whole jobs of (spark, data_dir) returning result DataFrames."""
