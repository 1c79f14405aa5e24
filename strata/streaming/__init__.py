"""Structured Streaming versions of the bronze load and its reports."""
