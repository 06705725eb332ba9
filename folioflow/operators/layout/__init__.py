"""Extract ordered text from pages of positioned blocks, shapes and cell grids.

Each page is a single row, so its geometry is computed within that row without a shuffle.
"""
