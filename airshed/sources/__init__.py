"""Readers and writers: raw tables, landed JSON, staged history, layer store."""
