"""Data quality checks for the layers, and audits for issues those checks cannot detect."""
