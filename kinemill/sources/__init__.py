"""Readers and writers for tables, folders of logger files, reports and shared storage."""
