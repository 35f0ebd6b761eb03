"""Readers for source tables and carrier statement files, all with explicit schemas."""
