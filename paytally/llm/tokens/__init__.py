"""Tokenize text and store the token ids in compressed files."""
