"""Generic DataFrame transformations with no film-specific logic."""
