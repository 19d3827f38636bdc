"""Models fitted to readings and trials."""
