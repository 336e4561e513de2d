"""Readers for the legacy exports and target tables, and writers for results."""
