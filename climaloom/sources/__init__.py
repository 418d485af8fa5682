"""Readers and writers for input tables, station files, archives, result tables and updatable tables."""
