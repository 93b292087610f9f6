"""Jobs that write to a store. All are safe to rerun and write each table atomically."""
