"""DataFrame transformations that build dashboard and audit tables."""
