"""DataFrame -> DataFrame operators of the telemetry flow and its reports."""
