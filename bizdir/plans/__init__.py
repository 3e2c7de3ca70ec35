"""plans of the business-directory engine."""
