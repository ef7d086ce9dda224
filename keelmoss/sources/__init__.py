"""Readers and writers for saved API pages, stored tables, databases and models."""
