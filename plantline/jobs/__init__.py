"""Entry points: each job takes (spark, source_dir, ...) and returns a DataFrame."""
