${previous_values_after_pages}
