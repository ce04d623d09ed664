"""DataFrame-to-DataFrame transformations; none of them reads a table by name."""
