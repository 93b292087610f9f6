"""Signals that help auditors prioritize reviews. They are leads, not findings."""
