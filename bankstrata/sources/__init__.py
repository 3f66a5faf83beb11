"""Readers and writers for source system extracts."""
