"""Models trained on workforce history. Each saves its artifacts and evaluation metrics."""
