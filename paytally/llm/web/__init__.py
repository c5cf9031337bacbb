"""Web archive processing and main text extraction."""
