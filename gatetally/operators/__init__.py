"""DataFrame transformations for the report pipeline and downstream analyses."""
