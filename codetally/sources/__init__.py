"""Readers and writers: tables, URL lists, tree scans, Git fetch and JSON files."""
