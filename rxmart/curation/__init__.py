"""Curation tools for the medication lookups: coverage gaps, suggestions and consistency checks."""
