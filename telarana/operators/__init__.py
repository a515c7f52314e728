"""DataFrame -> DataFrame operators of the crawler and its reports."""
