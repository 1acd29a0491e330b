"""Sources and sinks: landed tables, JSON and CSV files, workbooks, and the layer table store."""
