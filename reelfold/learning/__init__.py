"""Models trained on the catalogue and its search log."""
