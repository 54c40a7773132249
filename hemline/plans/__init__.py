"""DataFrame transformations that define each layer. They perform no I/O."""
