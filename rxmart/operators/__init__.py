"""Generic DataFrame transformations, independent of the medical domain."""
