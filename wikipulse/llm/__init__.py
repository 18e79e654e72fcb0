"""Preparation of training text: filtering, deduplication, masking, mixing, packing and archives."""
