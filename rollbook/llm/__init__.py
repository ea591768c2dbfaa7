"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package."""
