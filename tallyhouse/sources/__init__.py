"""Readers and writers for input tables, stored tables, feed files and report files."""
