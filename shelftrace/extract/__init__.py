"""Extract product rows from landed search pages and audit the crawls that produced them."""
