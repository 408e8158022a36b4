"""Readers and writers for inbox folders, table snapshots, the warehouse and report files."""
