"""DataFrame operators; each takes and returns DataFrames so it chains with ``transform``."""
