"""DataFrame-to-DataFrame operators: cleansing, star joins, the weekday/weekend
aggregate, reports, analytics and data-quality checks."""
