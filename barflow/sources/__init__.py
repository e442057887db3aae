"""Readers and writers: raw exchange tables, stored bars and fingerprints."""
