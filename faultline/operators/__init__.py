"""DataFrame-to-DataFrame operators. None of them creates a session or
collects fact rows to the driver."""
