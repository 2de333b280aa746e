"""Readers: table scans with explicit schemas, lookup loaders, text scans."""
