"""Readers for input tables and files, and writers for tables and exports."""
