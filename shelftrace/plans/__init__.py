"""Multi-step jobs: warehouse builds and end-to-end pipelines from the crawl to the mart."""
