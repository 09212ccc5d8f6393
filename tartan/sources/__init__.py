"""Readers and writers for text files, saved models and tables that support upserts."""
