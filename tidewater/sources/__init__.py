"""Readers, declared schemas, shared storage and catalog tables."""
