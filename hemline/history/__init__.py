"""Track changes to products, brands and prices across loads."""
