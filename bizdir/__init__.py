"""Business-directory tables on Spark.

Turns stored directory pages (listing and detail fetches) into a clean,
deduplicated company table: extraction, field cleaning, upserts by tax ID,
enrichment from detail pages, backlog selection and fill-rate reports, as
batch DataFrame jobs and Structured Streaming jobs.
"""
