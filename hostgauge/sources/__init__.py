"""Readers and writers for the tables, files, topics and databases samples move through."""
