"""Continuous cleaning and enrichment of sales files as they arrive."""
