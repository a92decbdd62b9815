"""Facts and reports built from the raw feeds."""
