"""Search over past cases and articles, and analysis of the links between cases."""
