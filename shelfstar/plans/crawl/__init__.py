"""Extract raw product records from stored HTTP responses and report on crawl health."""
