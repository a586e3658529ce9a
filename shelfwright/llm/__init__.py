"""Text corpus preprocessing for model training. Nothing else in the library depends on this package."""
