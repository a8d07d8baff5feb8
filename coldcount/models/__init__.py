"""Models trained on stock history. None of them modifies stored data."""
