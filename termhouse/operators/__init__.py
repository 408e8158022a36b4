"""DataFrame transformations. Nothing in this package modifies warehouse tables."""
