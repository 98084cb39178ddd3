"""Row-level operators: filters, JSON flatteners and the JSON node walk."""
