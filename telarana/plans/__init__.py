"""Multi-step plans: crawl state persistence, crawl rounds, and table jobs."""
