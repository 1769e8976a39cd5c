"""Readers and writers for the archive, raw lakes, bundles, tables and databases."""
