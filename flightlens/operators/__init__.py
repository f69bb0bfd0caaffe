"""DataFrame-to-DataFrame transforms over flights, requests, messages, searches and pages."""
