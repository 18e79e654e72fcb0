"""Readers, decoders and writers for the landed tables and the event log."""
