"""Readers and writers for input tables, CSV deliveries, stored tables and decision files."""
