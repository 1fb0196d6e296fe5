"""Currency conversion for rate feeds with gaps, duplicates or no direct quote."""
