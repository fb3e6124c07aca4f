"""End-to-end jobs and the named queries built from them."""
