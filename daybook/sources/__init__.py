"""Data sources. Every reader takes an explicit schema; schemas are never inferred from data."""
