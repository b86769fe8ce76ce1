"""Readers and writers for the exchange formats of recommendation data."""
