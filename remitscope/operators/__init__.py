"""Single-purpose DataFrame transformations."""
