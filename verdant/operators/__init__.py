"""Reusable DataFrame operators: quantiles, ordering, audits, reshaping, models."""
