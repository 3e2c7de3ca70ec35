"""sources of the business-directory engine."""
