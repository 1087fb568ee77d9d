"""Readers and writers: input tables, text folders, versioned snapshot tables."""
