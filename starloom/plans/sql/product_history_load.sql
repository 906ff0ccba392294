${history_after_pages}
