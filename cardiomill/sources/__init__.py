"""Readers and writers for input tables, raw files, output tables and submissions."""
