"""Readers and writers: tables, CSV exchange, one-time landing and saved models."""
