"""Statistical models for pricing, product classification, stock-outs and brand positioning."""
