"""DataFrame transformations that build the cleaned tables, marts, reports and insights."""
