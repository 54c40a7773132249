"""Raw-zone ingestion: validate, repair and read crawler uploads."""
