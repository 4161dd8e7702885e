"""Statistics over stored prices and trades."""
