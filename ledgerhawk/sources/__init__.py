"""Readers and writers for tables, CSV folders, topics and persistent stores."""
