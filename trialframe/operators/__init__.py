"""DataFrame-to-DataFrame operators and MLlib helpers."""
