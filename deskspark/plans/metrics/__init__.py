"""Resolution-time and satisfaction statistics."""
