"""operators of the business-directory engine."""
