"""Input schema definitions and the file readers that apply them."""
