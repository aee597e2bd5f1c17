"""Reports, chart data and summaries built on the star schema."""
