"""Column expressions for vectors, text, markup, JSON and images, and their supporting array helpers."""
