"""Readers and writers for the alert tables."""
