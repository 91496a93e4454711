"""Transform landed files into flat, typed staging tables."""
