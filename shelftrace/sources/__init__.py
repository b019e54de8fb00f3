"""Readers and writers for input tables, CSV folders, persisted tables and scratch storage."""
