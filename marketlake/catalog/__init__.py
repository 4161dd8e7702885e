"""Crawl a CSV lake and keep its tables registered in the Spark catalog."""
