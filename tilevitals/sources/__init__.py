"""Readers for raw input files, and writers for tables and file exports."""
