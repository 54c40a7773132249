"""Register the lake's layers in the SQL catalog with declared or inferred schemas."""
