"""Readers, decoders and storage for the audit tables."""
