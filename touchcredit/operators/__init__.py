"""Core DataFrame transformations for attribution. None of them writes to a table."""
