"""Content-based, collaborative filtering and text models."""
