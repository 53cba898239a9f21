"""DataFrame-to-DataFrame operators of the monitoring, forecast and status rules."""
