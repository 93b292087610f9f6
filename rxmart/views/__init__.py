"""Dashboard queries. Each takes a mart and returns a lazy DataFrame."""
