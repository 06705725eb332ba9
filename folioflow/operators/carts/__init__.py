"""Users' question carts, reconstructed from the request log."""
