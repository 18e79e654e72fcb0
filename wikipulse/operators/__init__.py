"""DataFrame operators over typed change events and statistics tables."""
