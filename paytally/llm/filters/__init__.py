"""Document filters for language, quality, licence and benchmark contamination."""
