"""Column expressions: distances, grids and line parsing."""
