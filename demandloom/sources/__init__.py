"""Readers and writers for the input and storage formats."""
