"""Sources and sinks: typed scans, file sinks, JDBC and validated loaders."""
