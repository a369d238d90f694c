"""Readers and writers for tables, export files, message topics and report files."""
