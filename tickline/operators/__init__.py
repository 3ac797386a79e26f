"""DataFrame operators: staging, latest versions, summaries, request and
response handling, monitoring and data-quality reports."""
