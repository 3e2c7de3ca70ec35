"""streaming of the business-directory engine."""
