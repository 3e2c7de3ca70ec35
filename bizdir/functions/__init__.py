"""functions of the business-directory engine."""
