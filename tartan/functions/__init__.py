"""Column expressions over numbers and feature vectors."""
