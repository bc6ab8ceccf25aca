"""DataFrame transformations. None of them modifies an archive."""
