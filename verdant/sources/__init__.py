"""Readers with declared schemas for the raw tables and file sources."""
