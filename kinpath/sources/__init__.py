"""Read input tables and convert each input type to updates."""
