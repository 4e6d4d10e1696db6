"""Readers and writers: tables, order CSV exports, JSON events and databases."""
