-- URLs that are visited or failed.
SELECT url FROM visited_pages UNION SELECT url FROM crawl_errors
