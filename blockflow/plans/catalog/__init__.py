"""Ingest other JSON endpoints: a product dimension and payloads with unknown schemas."""
