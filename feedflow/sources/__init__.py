"""Readers and writers for tables, topic folders and the headline API."""
