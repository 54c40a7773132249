"""Entity resolution and similarity matching for brands and products."""
