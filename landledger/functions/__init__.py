"""Column expressions: geometry, grid cells, labels and JSON text."""
