"""Column expressions used across the loads and queries."""
